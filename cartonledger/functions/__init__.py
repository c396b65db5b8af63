"""Column expressions for typed-in text: numbers, pack sizes, cartons, locations."""
