"""Reading and writing tables: raw Parquet inputs, CSV exports, warehouse loads."""
