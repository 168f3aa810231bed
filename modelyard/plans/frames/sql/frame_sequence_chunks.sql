SELECT drive_id, chunk_no, list_resize(list(frame_no ORDER BY frame_no), 8, -1) AS frame_nos, count(*)::INT AS frame_count
FROM (
    SELECT *, (row_number() OVER (PARTITION BY drive_id ORDER BY frame_no) - 1) // 8 AS chunk_no
    FROM (SELECT DISTINCT drive_id, frame_no FROM drive_frames)
)
GROUP BY drive_id, chunk_no
