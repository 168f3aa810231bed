WITH cells AS (
    SELECT image_id, split, label, unnest(range(3072)) AS place, unnest(pixels) / 255 AS value
    FROM labelled_images WHERE image_set = 'objects' AND len(pixels) = 3072
), means AS (
    SELECT place, coalesce(avg(value) FILTER (split = 'train'), 0) AS mean FROM cells GROUP BY place
)
SELECT image_id, split, list(value - mean ORDER BY place) AS centred,
       if(label BETWEEN 0 AND 9, [(class = label)::INT FOR class IN range(10)], NULL) AS one_hot
FROM cells JOIN means USING (place) GROUP BY image_id, split, label
