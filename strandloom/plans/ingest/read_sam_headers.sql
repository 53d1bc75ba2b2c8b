WITH split AS (
    SELECT *, string_split(line_text, chr(9)) AS f, file_name = (SELECT min(file_name) FROM sam_lines) AS is_job_header
    FROM sam_lines
    WHERE starts_with(line_text, '@') AND contains(line_text, chr(9))
), fields AS (
    SELECT *, unnest(f[2:]) AS field, unnest(range(1, len(f))) AS field_no FROM split WHERE f[1] != '@CO'
)
SELECT file_name, line_no, field_no::INT AS field_no, f[1][2:] AS record_type,
    if(contains(field, ':'), split_part(field, ':', 1), NULL) AS tag,
    regexp_replace(field, '^[^:]*:', '') AS tag_value, is_job_header
FROM fields
UNION ALL
SELECT file_name, line_no, 1, 'CO', NULL, line_text[5:], is_job_header FROM split WHERE f[1] = '@CO'
