"""Incremental rollups of line items that arrive as a stream of Parquet files."""
