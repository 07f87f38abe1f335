"""Source table profiling, data quality checks on cleaned tables, and previews of each cleaning rule."""
