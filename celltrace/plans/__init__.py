"""The jobs, one function of (spark, data_dir) each, grouped by subject."""
