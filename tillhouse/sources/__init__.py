"""Storage access for the landing folder, lake tables and SQL warehouse."""
