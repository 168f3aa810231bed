WITH numbers AS (
    SELECT COLUMNS(* EXCLUDE (id, split, idhogar, edjefe, edjefa))::DOUBLE FROM household_members WHERE split = 'train'
), correlations AS (
    SELECT column_name, corr(value, target) AS correlation
    FROM (UNPIVOT numbers ON COLUMNS(* EXCLUDE (target)) INTO NAME column_name VALUE value)
    WHERE isfinite(value) AND target IS NOT NULL
    GROUP BY column_name HAVING min(value) < max(value) AND min(target) < max(target)
), ranked AS (
    SELECT 'highest' AS side, row_number() OVER (ORDER BY round(correlation, 9) DESC, column_name)::INT AS position, *
    FROM correlations
    UNION ALL
    SELECT 'lowest', row_number() OVER (ORDER BY round(correlation, 9), column_name)::INT, * FROM correlations
)
SELECT * FROM ranked WHERE position <= 20
