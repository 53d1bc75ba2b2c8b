"""Jobs that detect duplicates and compute duplication metrics."""
