WITH files AS (
    SELECT DISTINCT drive_id, filename, regexp_extract(filename, '[0-9]+')::BIGINT AS frame_no
    FROM drive_log WHERE regexp_full_match(filename, 'center/[0-9]{1,18}\.jpg')
)
SELECT drive_id, filename, row_number() OVER (PARTITION BY drive_id ORDER BY frame_no, filename) - 1 AS position,
       if(position < count(*) OVER (PARTITION BY drive_id) * 40000 // 45568, 'train_data', 'test_data') AS folder,
       EXISTS (FROM drive_frames frame WHERE frame.drive_id = files.drive_id AND frame.frame_no = files.frame_no) AS copied
FROM files
