"""Structured Streaming jobs that process new Parquet files as they arrive.

Each job takes a ``folder`` for its checkpoints and tables, and a ``Pace``. When restarted
with the same folder, it resumes from its checkpoints without losing or duplicating rows.
"""
