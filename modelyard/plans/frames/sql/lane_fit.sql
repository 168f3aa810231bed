WITH ends AS (
    SELECT video_id, frame_no, sign((y2 - y1) / (x2 - x1))::INT AS slope_sign,
           unnest([x1, x2])::HUGEINT AS x, unnest([y1, y2])::HUGEINT AS y
    FROM lane_segments WHERE abs((y2 - y1) / nullif(x2 - x1, 0)) >= 0.5 AND abs((y2 - y1) / nullif(x2 - x1, 0)) < 1
)
SELECT video_id, frame_no, slope_sign, count(*) // 2 AS segment_count,
       (count(*) * sum(x * y) - sum(x) * sum(y)) / (count(*) * sum(x * x) - sum(x) * sum(x)) AS slope,
       avg(y) - slope * avg(x) AS intercept,
       trunc(round((360 - intercept) / nullif(slope, 0), 6))::BIGINT AS x_near,
       trunc(round((250 - intercept) / nullif(slope, 0), 6))::BIGINT AS x_far
FROM ends GROUP BY video_id, frame_no, slope_sign
