"""Column expressions: lenient casts, money, dates, fingerprints and CSV fields."""
