"""Pit stop durations and the effect of pit stops on race outcomes."""
