"""Composite jobs: the balance, the leader report, summaries, checks and estimates."""
