-- Of three disjoint words of a read, two mismatches spoil two at most; here the words are taken from its end.
WITH mates AS (
    SELECT file_name, 2 * pair_no + unnest([0, 1]) AS read_no, read_name, upper(unnest([seq1, seq2])) AS seq
    FROM split_mates
), strands AS (
    SELECT file_name, read_no, unnest([false, true]) AS is_reverse,
        unnest([seq, reverse(translate(seq, 'ACGT', 'TGCA'))]) AS letters
    FROM mates
    WHERE length(seq) >= 60
), stretches AS (
    SELECT contig, min(start_pos) AS origin, upper(string_agg(bases, '' ORDER BY start_pos)) AS genome
    FROM (
        SELECT *,
            start_pos + length(bases) - sum(length(bases)) OVER (PARTITION BY contig ORDER BY start_pos) AS stretch
        FROM ref_blocks
    )
    GROUP BY contig, stretch
), genome_words AS (
    SELECT contig, origin, unnest(range(length(genome))) AS place,
        unnest([substr(genome, i + 1, 16) FOR i IN range(length(genome))]) AS word
    FROM stretches
), candidates AS (
    SELECT DISTINCT file_name, read_no, is_reverse, letters, contig, origin, place - skipped AS shift
    FROM (SELECT *, length(letters) - unnest([16, 32, 48]) AS skipped FROM strands)
    JOIN genome_words ON word = substr(letters, skipped + 1, 16)
), laid AS (
    SELECT c.*, substr(genome, shift + 1, length(letters)) AS under
    FROM candidates c
    JOIN stretches USING (contig, origin)
    WHERE shift >= 0 AND shift + length(letters) <= length(genome)
), compared AS (
    SELECT *, len([
        i FOR i IN generate_series(1, length(letters)) IF letters[i] != under[i] OR NOT contains('ACGT', under[i])
    ])::INT AS mismatches
    FROM laid
), placed AS (
    SELECT * FROM mates
    LEFT JOIN (
        SELECT * FROM compared
        WHERE mismatches <= 2
        QUALIFY count(*) OVER (PARTITION BY file_name, read_no ORDER BY mismatches) = 1
    ) USING (file_name, read_no)
)
SELECT r.file_name, r.read_no, r.read_name,
    1 + if(r.read_no % 2 = 0, 64, 128) + if(r.contig IS NULL, 4, 0) + if(m.contig IS NULL, 8, 0)
        + if(r.is_reverse, 16, 0) + if(m.is_reverse, 32, 0) AS flag,
    r.contig, r.origin + r.shift AS pos, r.mismatches
FROM placed r
JOIN placed m ON m.file_name = r.file_name AND m.read_no = xor(r.read_no, 1)
