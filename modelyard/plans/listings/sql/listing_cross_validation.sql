WITH folded AS (
    SELECT category_name, deal_probability AS label, (ntile(5) OVER (ORDER BY row_no, item_id) - 1)::INT AS fold
    FROM listings WHERE split = 'train' AND deal_probability BETWEEN 0 AND 1
    QUALIFY count(*) OVER () >= 5
), predicted AS (
    SELECT fold, label, coalesce(
        avg(label) OVER (PARTITION BY category_name ORDER BY fold
                         ROWS BETWEEN UNBOUNDED PRECEDING AND UNBOUNDED FOLLOWING EXCLUDE GROUP),
        avg(label) OVER (ORDER BY fold ROWS BETWEEN UNBOUNDED PRECEDING AND UNBOUNDED FOLLOWING EXCLUDE GROUP)
    ) AS prediction
    FROM folded
), scores AS (
    SELECT fold, unnest(['rmse', 'rmsle', 'mae']) AS metric, count(*) AS row_count,
           unnest([sqrt(avg((prediction - label) ** 2)), sqrt(avg((ln(1 + prediction) - ln(1 + label)) ** 2)),
                   avg(abs(prediction - label))]) AS score
    FROM predicted GROUP BY fold
)
SELECT *, avg(score) OVER (PARTITION BY metric) AS mean_score, stddev_pop(score) OVER (PARTITION BY metric) AS std_score
FROM scores
