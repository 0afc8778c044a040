"""Named jobs: each takes (spark, tables_dir) and returns the job's DataFrame."""
