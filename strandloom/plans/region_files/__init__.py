"""End-to-end pipeline from reads or alignments to one sorted, preprocessed output per region."""
