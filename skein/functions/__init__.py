"""Column expressions used by the jobs. All are built-in Spark expressions."""
