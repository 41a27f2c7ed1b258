"""The Parquet store: points, registry, rejects and per-batch counts."""
