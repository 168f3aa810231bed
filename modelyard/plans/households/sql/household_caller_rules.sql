WITH answers AS (
    SELECT *, if(edjefe IN ('yes', 'no'), edjefa, edjefe) AS answer FROM household_members
), gaps AS (
    SELECT id, split, idhogar,
           escolari::BIGINT - CASE WHEN edjefe = 'yes' AND edjefa = 'no' OR edjefe = 'no' AND edjefa = 'yes' THEN 1
                                   WHEN edjefe = 'no' AND edjefa = 'no' THEN 0
                                   WHEN regexp_full_match(answer, '[0-9]{1,9}') THEN answer::INT END AS schooling_gap
    FROM answers
)
SELECT id, schooling_gap, median(schooling_gap::DOUBLE) OVER (PARTITION BY split, idhogar) AS median_gap FROM gaps
