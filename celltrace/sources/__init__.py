"""Reading inputs: typed Parquet, one-hour scans, JDBC sources and landed CSV lines."""
