"""Table-to-table jobs: the daily load, backfills, maintenance and publishing."""
