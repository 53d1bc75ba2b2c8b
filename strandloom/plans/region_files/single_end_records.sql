-- The input of a job that ignores mates when routing.
SELECT *, false AS follows_mate FROM alignments
