WITH RECURSIVE spots AS (
    SELECT read_name, kept_name, string_split(read_name, ':') AS f, try_cast(f[6] AS BIGINT) AS x,
        try_cast(f[7] AS BIGINT) AS y
    FROM mark_duplicate_pairs
    WHERE len(f) = 7 AND regexp_full_match(f[6], '[0-9]{1,9}') AND regexp_full_match(f[7], '[0-9]{1,9}')
), links AS (
    SELECT a.read_name, b.read_name AS other
    FROM spots a
    JOIN spots b ON a.kept_name = b.kept_name AND a.f[1:5] = b.f[1:5]
    WHERE a.read_name != b.read_name AND abs(a.x - b.x) <= 100 AND abs(a.y - b.y) <= 100
), reachable AS (
    SELECT * FROM links
    UNION
    SELECT r.read_name, l.other FROM reachable r JOIN links l ON l.read_name = r.other
)
SELECT read_name, min(other) AS cluster_name, count(*) AS cluster_size FROM reachable GROUP BY ALL
