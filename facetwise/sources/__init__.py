"""Sources and sinks: Parquet, CSV, databases, named tables and atomic publishing."""
