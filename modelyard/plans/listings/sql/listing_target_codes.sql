WITH ads AS (
    SELECT item_id, split, deal_probability AS label,
           if(split = 'train', (row_number() OVER (PARTITION BY split ORDER BY row_no, item_id) - 1) % 5, -1) AS fold,
           user_id, region, city, parent_category_name, category_name, user_type, param_1, param_2, param_3,
           printf('%.1f', if(image_top_1 IS NULL OR isnan(image_top_1), -999, image_top_1)) AS image_top_1
    FROM listings WHERE (split = 'train' AND deal_probability BETWEEN 0 AND 1) OR split = 'test'
), cells AS (
    SELECT item_id, split, fold, label, category, coalesce(text, 'nan') AS level
    FROM ads UNPIVOT INCLUDE NULLS (text FOR category IN (COLUMNS(* EXCLUDE (item_id, split, fold, label))))
), sums AS (
    SELECT category, level, fold, sum(label) AS total, count(*) AS size FROM cells WHERE fold >= 0 GROUP BY ALL
), means AS (
    SELECT own.fold, avg(ads.label) AS mean
    FROM (SELECT DISTINCT fold FROM ads) own LEFT JOIN ads ON ads.fold NOT IN (own.fold, -1) GROUP BY ALL
), codes AS (
    SELECT item_id, split, nullif(cells.fold, -1) AS fold, cells.category || '_code' AS name,
           (coalesce(sum(total), 0) + 10 * any_value(mean)) / (coalesce(sum(size), 0) + 10) AS code
    FROM cells JOIN means USING (fold)
    LEFT JOIN sums ON sums.category = cells.category AND sums.level = cells.level AND sums.fold != cells.fold
    GROUP BY ALL
)
SELECT * FROM codes PIVOT (any_value(code) FOR name IN (
    'user_id_code', 'region_code', 'city_code', 'parent_category_name_code', 'category_name_code', 'user_type_code',
    'image_top_1_code', 'param_1_code', 'param_2_code', 'param_3_code'
))
