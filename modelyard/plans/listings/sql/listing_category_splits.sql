WITH labelled AS (
    SELECT deal_probability, user_id, region, city, parent_category_name, category_name, user_type, param_1, param_2,
           param_3, printf('%.1f', if(image_top_1 IS NULL OR isnan(image_top_1), -999, image_top_1)) AS image_top_1
    FROM listings WHERE split = 'train' AND deal_probability BETWEEN 0 AND 1
), levels AS (
    SELECT column_name, coalesce(text, 'nan') AS level, count(*) AS row_count, avg(deal_probability) AS mean_label
    FROM labelled UNPIVOT INCLUDE NULLS (text FOR column_name IN (COLUMNS(* EXCLUDE deal_probability)))
    GROUP BY ALL
), cuts AS (
    SELECT *, sum(row_count) OVER upto AS low_rows, sum(row_count * mean_label) OVER upto AS low_sum,
           sum(row_count) OVER whole AS all_rows, sum(row_count * mean_label) OVER whole AS all_sum
    FROM levels
    WINDOW whole AS (PARTITION BY column_name), upto AS (PARTITION BY column_name ORDER BY mean_label, level)
), gains AS (
    SELECT column_name, low_rows, low_sum ** 2 / low_rows + (all_sum - low_sum) ** 2 / nullif(all_rows - low_rows, 0)
                                  - all_sum ** 2 / all_rows AS saved
    FROM cuts
), best AS (
    SELECT column_name, max(saved) AS saved, arg_max(low_rows, saved) AS cut FROM gains WHERE saved > 1e-9 GROUP BY ALL
)
SELECT column_name, level, row_count, mean_label, if(low_rows > cut, 'high', 'low') AS side, coalesce(saved, 0) AS gain
FROM cuts LEFT JOIN best USING (column_name)
