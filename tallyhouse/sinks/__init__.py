"""Writers for text output and incrementally updated Parquet tables."""
