-- The records that a job works on, and whether their mates' positions route them too.
SELECT *, true AS follows_mate FROM alignments
