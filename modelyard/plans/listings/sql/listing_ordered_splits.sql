SELECT item_id, row_number() OVER file_order - 1 AS position,
       if(row_number() OVER file_order > count(*) OVER () - least(200000, count(*) OVER () // 5), 'valid', 'train') AS tail_role,
       CASE WHEN activation_date <= DATE '2017-04-07' THEN 'train'
            WHEN activation_date >= DATE '2017-04-08' THEN 'valid' END AS date_role,
       (ntile(5) OVER file_order - 1)::INT AS fold
FROM listings WHERE split = 'train'
WINDOW file_order AS (ORDER BY row_no, item_id)
