"""PII detection and redaction in pure Spark SQL.

Validated matches of strict regexes (``patterns``) are always accepted. Looser regexes generate overlapping
candidates. Boosted trees (``boosting``) score these on format and context (``features``), and calibrated thresholds
(``model``) decide which are added. The trees compile to a single expression, so ``spans`` needs no shuffle.
"""
