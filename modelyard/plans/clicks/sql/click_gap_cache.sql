WITH train AS (
    SELECT *, row_number() OVER (ORDER BY row_no) - 1 AS place, count(*) OVER () AS n
    FROM ad_clicks WHERE split = 'train'
), selected AS (
    SELECT * EXCLUDE (place, n) FROM train WHERE place >= 3 * n // 5 AND place < 3 * n // 4
    UNION ALL
    SELECT * FROM ad_clicks WHERE split = 'test'
), timed AS (
    SELECT *, epoch(date_trunc('second', click_time))::BIGINT AS second FROM selected
)
SELECT row_no,
       lead(second, 1, 3000000000) OVER (PARTITION BY ip, app, device, os ORDER BY row_no) - second AS next_click
FROM timed
