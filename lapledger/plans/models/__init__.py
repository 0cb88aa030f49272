"""Spark MLlib models trained on features built with the DataFrame API."""
