"""Writers for job output directories, sorted tables and text, SAM and BAM."""
