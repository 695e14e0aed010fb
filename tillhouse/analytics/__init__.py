"""Reports on revenue, customers, prices and baskets, computed from the fact table."""
