"""Column expressions built from native Spark functions, for batch and streaming DataFrames."""
