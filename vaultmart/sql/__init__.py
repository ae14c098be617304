"""SQL statements, in DuckDB's dialect, of what the jobs return; used to test them."""
