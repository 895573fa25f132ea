"""Reading and writing: CSV sources, Parquet tables, the catalog and scratch space."""
