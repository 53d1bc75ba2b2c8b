"""Executor-side encoders and decoders for the binary formats in the public SAM/BAM specification."""
