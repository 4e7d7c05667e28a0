"""Table schemas, readers (Parquet, JDBC) and table locations."""
