WITH gathered AS (
    SELECT file_name, line_no // 4 AS read_no, list(line_text ORDER BY line_no) AS lines
    FROM fastq_lines
    GROUP BY ALL
), titled AS (
    SELECT *, regexp_replace(regexp_split_to_array(lines[1][2:], '[ \t]')[1], '/[12]$', '') AS name
    FROM gathered
), judged AS (
    SELECT *, CASE
        WHEN len(lines) < 4 THEN 'incomplete'
        WHEN NOT starts_with(lines[1], '@') OR name = '' THEN 'bad_header'
        WHEN NOT regexp_full_match(lines[2], '[A-Za-z]+') THEN 'bad_bases'
        WHEN NOT starts_with(lines[3], '+') THEN 'bad_separator'
        WHEN length(lines[4]) != length(lines[2]) OR regexp_matches(lines[4], '[^!-~]') THEN 'bad_quality'
        ELSE 'ok' END AS status
    FROM titled
)
SELECT file_name, read_no, (read_no % 2 + 1)::INT AS mate, status,
    if(status = 'ok', name, NULL) AS read_name,
    if(status = 'ok', lines[2], NULL) AS seq,
    if(status = 'ok', lines[4], NULL) AS qual
FROM judged
