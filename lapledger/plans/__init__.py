"""Batch jobs, grouped by subject area. ``facts`` holds their shared definitions."""
