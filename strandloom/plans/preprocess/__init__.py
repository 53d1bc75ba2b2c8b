"""Preprocessing steps of the full pipeline that can also run as standalone jobs."""
