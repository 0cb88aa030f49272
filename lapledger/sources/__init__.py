"""Readers and writers for Parquet, CSV datasets and exports, and incrementally updated tables."""
