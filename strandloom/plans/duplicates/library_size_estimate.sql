WITH RECURSIVE bisection AS (
    SELECT lib, count(*) AS pairs, count(*) FILTER (NOT is_duplicate) AS distinct_pairs,
        distinct_pairs::DOUBLE AS low, 1e20 AS high, 0 AS step
    FROM mark_duplicate_pairs
    GROUP BY lib
    UNION ALL
    SELECT lib, pairs, distinct_pairs, if(is_low, middle, low), if(is_low, high, middle), step + 1
    FROM (
        SELECT *, sqrt(low * high) AS middle, pairs / middle / 2 AS half,
            2 * middle * tanh(half) / (1 + tanh(half)) < distinct_pairs AS is_low
        FROM bisection
        WHERE step < 100
    )
)
SELECT lib, pairs, distinct_pairs, if(distinct_pairs < pairs, low, NULL) AS library_size,
    library_size * (1 - exp(-2 * pairs / library_size)) AS distinct_if_doubled
FROM bisection
WHERE step = 100
