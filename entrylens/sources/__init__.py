"""Reading the archive and writing results: schemas, Parquet, CSV and versioned outputs."""
