SELECT read_group, score, cycle, count(*) AS observations, count(*) FILTER (is_mismatch) AS mismatches,
    -10 * log10((mismatches + 1) / (observations + 2)) AS empirical_score
FROM base_observations
GROUP BY read_group, score, cycle
