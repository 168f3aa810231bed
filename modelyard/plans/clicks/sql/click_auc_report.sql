WITH labelled AS (
    SELECT app, channel, is_attributed AS label,
           if(row_number() OVER (ORDER BY row_no DESC) <= least(2500000, count(*) OVER () // 10), 'valid', 'train') AS role
    FROM ad_clicks WHERE split = 'train' AND is_attributed IN (0, 1)
), scored AS (
    SELECT role, label,
           coalesce(avg(label::DOUBLE) FILTER (role = 'train') OVER (PARTITION BY app, channel),
                    avg(label::DOUBLE) FILTER (role = 'train') OVER ()) AS score
    FROM labelled
), ranked AS (
    SELECT role, label,
           rank() OVER (PARTITION BY role ORDER BY score) + (count(*) OVER (PARTITION BY role, score) - 1) / 2 AS place
    FROM scored
)
SELECT role, count(*) FILTER (label = 1) AS positives, count(*) FILTER (label = 0) AS negatives,
       (sum(place * label) - positives * (positives + 1) / 2) / nullif(positives * negatives, 0) AS auc
FROM ranked GROUP BY role
