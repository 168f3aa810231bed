WITH examples AS (
    SELECT line_no, angle, row_number() OVER (ORDER BY line_no) - 1 AS place
    FROM drive_log WHERE route IN (1, 2, 4, 5, 6) AND isfinite(angle) AND starts_with(filename, 'center')
), turns AS (
    SELECT unnest(range(128 * 32 * greatest(1, count(*) // 128))) AS turn, nullif(count(*), 0) AS n FROM examples
)
SELECT turn // 128 AS step, (turn % 128)::INT AS slot, line_no, angle FROM turns JOIN examples ON place = turn % n
