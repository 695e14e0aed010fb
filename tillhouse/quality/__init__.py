"""Data quality checks for file deliveries, raw values, pending merges and the fact table."""
