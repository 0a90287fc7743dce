"""Jobs over a folder of source tables: each takes (spark, tables_dir) and returns a DataFrame."""
