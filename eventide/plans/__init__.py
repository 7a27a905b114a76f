"""End-to-end jobs. Each job takes (spark, tables_dir) and returns a DataFrame."""
