WITH ranked AS (
    SELECT id, dense_rank() OVER (ORDER BY target) - 1 AS target_rank, count(DISTINCT target) OVER () AS d
    FROM account_values WHERE split = 'train' AND isfinite(target) AND target >= 0
)
SELECT id, target_rank,
       least(target_rank // nullif(d // 2, 0), 1)::INT AS class_2,
       least(target_rank // nullif(d // 3, 0), 2)::INT AS class_3,
       least(target_rank // nullif(d // 4, 0), 3)::INT AS class_4,
       least(target_rank // nullif(d // 5, 0), 4)::INT AS class_5
FROM ranked
