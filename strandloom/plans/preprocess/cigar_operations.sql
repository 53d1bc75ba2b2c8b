-- One row per operation of a well-formed CIGAR, with the genome and read position at which it begins.
WITH tokens AS (
    SELECT rec_id, contig, pos, regexp_extract_all(cigar, '[0-9]+.') AS parts
    FROM job_records
    WHERE regexp_full_match(cigar, '([0-9]{1,9}[MIDNSHP=X])+')
), listed AS (
    SELECT rec_id, contig, pos, unnest(parts) AS token, unnest(range(len(parts))) AS op_no FROM tokens
), sized AS (
    SELECT *, token[-1] AS kind, token[:-2]::BIGINT AS size,
        if(kind IN ('M', 'D', 'N', '=', 'X'), size, 0) AS on_genome,
        if(kind IN ('M', 'I', 'S', '=', 'X'), size, 0) AS on_read,
        least(on_genome, on_read) AS aligned
    FROM listed
)
SELECT * EXCLUDE (pos), (pos + sum(on_genome) OVER w - on_genome)::BIGINT AS start_pos,
    (1 + sum(on_read) OVER w - on_read)::BIGINT AS read_pos
FROM sized
WINDOW w AS (PARTITION BY rec_id ORDER BY op_no)
