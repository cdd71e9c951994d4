"""Build the marts from the full event history and publish them as Parquet directories."""
