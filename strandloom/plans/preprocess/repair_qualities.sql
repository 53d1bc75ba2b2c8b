WITH coded AS (
    SELECT *, [unicode(c) FOR c IN regexp_extract_all(qual, '.')] AS codes FROM region_sorted_records
), guessed AS (
    SELECT *,
        coalesce(arg_min(list_max(codes), place) FILTER (qual != '') OVER w > 93, false) AS is_old
    FROM coded
    WINDOW w AS (PARTITION BY region_id)
)
SELECT region_id, rec_id, if(is_old, 'ILLUMINA', 'SANGER') AS encoding,
    coalesce(is_old AND list_min(codes) - 31 < 33, false) AS failed,
    if(is_old AND NOT failed AND qual != '', array_to_string([chr(greatest(c - 31, 33)) FOR c IN codes], ''),
    qual) AS qual
FROM guessed
