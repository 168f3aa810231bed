WITH contents AS (
    SELECT column_name, list(value ORDER BY id) AS cells, count(DISTINCT value) AS variety
    FROM (UNPIVOT (FROM account_values WHERE split = 'train') ON COLUMNS('^v\d+$') INTO NAME column_name VALUE value)
    GROUP BY column_name
), compared AS (
    SELECT column_name, variety, min(column_name) OVER (PARTITION BY cells) AS first_equal FROM contents
)
SELECT column_name,
       CASE WHEN variety <= 1 THEN 'constant' WHEN first_equal < column_name THEN 'duplicate' ELSE 'kept' END AS status,
       if(status = 'duplicate', first_equal, NULL) AS same_as
FROM compared
