"""Jobs that call, combine and annotate variants."""
