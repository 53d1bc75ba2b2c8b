"""Jobs that align reads or pipe them to external programs."""
