WITH counts AS (
    SELECT count(*) - count(if(typeof(COLUMNS(*)) = 'DOUBLE', nullif(COLUMNS(*)::VARCHAR, 'nan'), COLUMNS(*)::VARCHAR))
    FROM parcels
)
SELECT column_name, missing_count, (row_number() OVER (ORDER BY missing_count, column_name) - 1)::INT AS position
FROM (UNPIVOT counts ON COLUMNS(*) INTO NAME column_name VALUE missing_count)
WHERE missing_count > 0
