"""Quality control jobs for sequencing runs and their base qualities."""
