WITH sets AS (
    SELECT image_set, split, count(*) AS image_count, sum(len(pixels))::BIGINT AS value_count
    FROM labelled_images GROUP BY ALL
), pooled AS (
    SELECT image_set, split, avg(value) AS mean, stddev_pop(value) AS std, min(value)::INT AS minimum,
           max(value)::INT AS maximum, avg((value = 0)::INT) AS zero_share
    FROM (SELECT image_set, split, unnest(pixels) AS value FROM labelled_images) GROUP BY ALL
)
SELECT * FROM sets LEFT JOIN pooled USING (image_set, split)
