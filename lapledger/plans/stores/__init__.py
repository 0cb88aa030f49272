"""Persisted tables and exports that are kept up to date after an initial load.

Each job takes an output ``folder``, which defaults to a scratch directory.
"""
