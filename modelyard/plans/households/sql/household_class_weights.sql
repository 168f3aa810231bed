SELECT id, target, count(*) OVER () / (count(DISTINCT target) OVER () * count(*) OVER (PARTITION BY target)) AS weight
FROM household_members WHERE split = 'train' AND parentesco1 = 1 AND target BETWEEN 1 AND 4
