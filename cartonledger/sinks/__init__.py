"""Table writes: replaced, partition-overwritten, appended and staged tables."""
