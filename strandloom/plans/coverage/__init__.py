"""Jobs that analyze read depth and exome targets."""
