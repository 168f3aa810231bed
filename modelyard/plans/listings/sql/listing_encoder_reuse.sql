WITH train AS (
    FROM listings WHERE split = 'train'
), cities AS (
    SELECT name, row_number() OVER (ORDER BY name) - 1 AS city_code
    FROM (SELECT DISTINCT coalesce(city, 'nan') AS name FROM train)
)
SELECT item_id,
       if(isfinite(price), price, (SELECT avg(price) FROM train WHERE isfinite(price))) AS price,
       coalesce(param_1, (SELECT param_1 FROM train WHERE param_1 IS NOT NULL
                          GROUP BY param_1 ORDER BY count(*) DESC, param_1 LIMIT 1)) AS param_1,
       city_code
FROM listings LEFT JOIN cities ON name = coalesce(city, 'nan')
WHERE split = 'test'
