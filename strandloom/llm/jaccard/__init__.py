"""Exact similarity join of documents on the Jaccard similarity of their word shingles.

Jaccard distance is a metric, so ``voronoi`` and ``regions`` can use pivot-based partitioning: each document is assigned
to the cell of its nearest pivot, the triangle inequality determines which other cells it must be replicated to, and
the cells are joined recursively in the same way. Pivots cannot separate documents that share no shingles with any
pivot, which is most of a corpus, so ``screening`` first splits the corpus into regions that no similar pair can span.
"""
