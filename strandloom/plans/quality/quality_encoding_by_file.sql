SELECT file_name, if(arg_min(list_max(scores), rec_id) > 60, 'ILLUMINA', 'SANGER') AS encoding, count(*) AS records,
    count(*) FILTER (list_max(scores) > 60) AS illumina_records,
    count(*) FILTER (list_min(scores) < 31) AS unfixable_records,
    min(list_min(scores)) AS min_score, max(list_max(scores)) AS max_score
FROM (SELECT *, [unicode(c) - 33 FOR c IN regexp_extract_all(qual, '.')] AS scores FROM alignments WHERE qual != '')
GROUP BY ALL
