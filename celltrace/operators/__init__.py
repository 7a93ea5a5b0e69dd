"""DataFrame operators the jobs are built from: range joins, bearer windows, tables, upsert, graphs."""
