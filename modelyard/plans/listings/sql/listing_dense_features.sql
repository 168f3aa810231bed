WITH prepared AS (
    SELECT *, CASE WHEN isfinite(price) AND price + 0.001 > 0 THEN ln(price + 0.001) END AS logarithm,
           printf('%.1f', if(image_top_1 IS NULL OR isnan(image_top_1), -999, image_top_1)) AS picture_class
    FROM listings
)
SELECT item_id, coalesce(logarithm, avg(logarithm) OVER ()) AS log_price,
       (isodow(activation_date) - 1)::INT AS weekday, week(activation_date)::INT AS week,
       day(activation_date)::INT AS day,
       dense_rank() OVER (ORDER BY coalesce(user_id, 'nan')) - 1 AS user_id_code,
       dense_rank() OVER (ORDER BY coalesce(region, 'nan')) - 1 AS region_code,
       dense_rank() OVER (ORDER BY coalesce(city, 'nan')) - 1 AS city_code,
       dense_rank() OVER (ORDER BY coalesce(parent_category_name, 'nan')) - 1 AS parent_category_name_code,
       dense_rank() OVER (ORDER BY coalesce(category_name, 'nan')) - 1 AS category_name_code,
       dense_rank() OVER (ORDER BY coalesce(user_type, 'nan')) - 1 AS user_type_code,
       dense_rank() OVER (ORDER BY picture_class) - 1 AS image_top_1_code,
       dense_rank() OVER (ORDER BY coalesce(param_1, 'nan')) - 1 AS param_1_code,
       dense_rank() OVER (ORDER BY coalesce(param_2, 'nan')) - 1 AS param_2_code,
       dense_rank() OVER (ORDER BY coalesce(param_3, 'nan')) - 1 AS param_3_code
FROM prepared
