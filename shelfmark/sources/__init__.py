"""Table sources and sinks: Parquet inputs, the warehouse, CSV and JSON exports."""
