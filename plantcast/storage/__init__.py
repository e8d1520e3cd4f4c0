"""Table storage for jobs: Parquet folders on the shared file system, and SQL warehouses."""
