WITH guessed AS (
    SELECT *, first_value(regexp_matches(qual, '[\^-~]')) OVER (PARTITION BY file_name ORDER BY read_no) AS is_old
    FROM read_fastq
    WHERE status = 'ok'
), cycles AS (
    SELECT is_old, mate, unnest(range(length(seq))) + 1 AS place, unnest(string_split(seq, '')) AS letter,
        unicode(unnest(string_split(qual, ''))) - if(is_old, 64, 33) AS score
    FROM guessed
)
SELECT if(is_old, 'ILLUMINA', 'SANGER') AS encoding, mate, place::INT AS cycle, count(*) AS bases,
    avg(score) AS mean_score,
    min(score) AS min_score, max(score) AS max_score, count(*) FILTER (letter IN ('N', 'n')) AS uncalled
FROM cycles
GROUP BY ALL
