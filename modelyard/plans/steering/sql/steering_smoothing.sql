WITH lines AS (
    FROM drive_log WHERE isfinite(angle) AND starts_with(filename, 'center')
)
SELECT line_no, drive_id, angle, list_reduce(history, lambda smoothed, next: 0.5 * smoothed + 0.5 * next) AS smoothed
FROM (SELECT *, list(angle) OVER (PARTITION BY drive_id ORDER BY logged_at, line_no) AS history FROM lines)
