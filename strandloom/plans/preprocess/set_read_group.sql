SELECT rec_id, a.read_group AS old_read_group, 'run7' AS read_group, 'libS' AS lib, 'ILLUMINA' AS platform,
    'UNIT1' AS platform_unit, 'donor_1' AS sample_name,
    array_to_string(list_append([t FOR t IN a.tags IF NOT starts_with(t, 'RG:')], 'RG:Z:run7'), chr(9)) AS tags
FROM alignments a
