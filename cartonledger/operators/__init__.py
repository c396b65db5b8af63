"""Building blocks on forms, sales and additional allocations."""
