WITH cells AS (
    SELECT drive_id, frame_no, unnest(range(3072))::INT AS place, unnest(pixels[1:-:3]) AS red, unnest(pixels[2:-:3]) AS green
    FROM (SELECT DISTINCT ON (drive_id, frame_no) * FROM drive_frames WHERE len(pixels) = 9216)
), paint AS (
    SELECT drive_id, frame_no, place % 64 AS x, place // 64 AS y
    FROM cells
    WHERE red >= 200 AND green >= 150 AND y BETWEEN 25 AND 36 AND 11 * least(x, 64 - x) >= 24 * (36 - y)
), votes AS (
    SELECT *, floor(x * cos(radians(t)) + y * sin(radians(t)) + 0.500001) AS line,
           y * cos(radians(t)) - x * sin(radians(t)) AS along
    FROM (SELECT *, unnest(range(180)) AS t FROM paint)
), cut AS (
    SELECT *, coalesce(abs(x - lag(x) OVER on_line) > 3 OR abs(y - lag(y) OVER on_line) > 3, false)::INT AS starts_run
    FROM votes WINDOW on_line AS (PARTITION BY drive_id, frame_no, t, line ORDER BY along)
), runs AS (
    SELECT drive_id, frame_no, list_sort([arg_min([x, y], along), arg_max([x, y], along)]) AS ends, count(*) AS points
    FROM (SELECT *, sum(starts_run) OVER (PARTITION BY drive_id, frame_no, t, line ORDER BY along) AS run FROM cut)
    GROUP BY drive_id, frame_no, t, line, run HAVING points >= 5
)
SELECT drive_id, frame_no, ends[1][1] AS x1, ends[1][2] AS y1, ends[2][1] AS x2, ends[2][2] AS y2,
       max(points)::INT AS votes
FROM runs WHERE x2 - x1 >= 10 OR abs(y2 - y1) >= 10 GROUP BY ALL
