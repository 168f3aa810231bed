WITH marked AS (
    SELECT *, meaneduc IS NULL OR isnan(meaneduc) AS lacks_mean, if(edjefe IN ('yes', 'no'), edjefa, edjefe) AS answer
    FROM household_members
), filled AS (
    SELECT *, avg(escolari) FILTER (lacks_mean) OVER (PARTITION BY split, idhogar) AS mean_schooling FROM marked
)
SELECT id, if(NOT isnan(v2a1), v2a1, 0) AS v2a1, if(NOT isnan(v18q1), v18q1, 0) AS v18q1,
       if(split = 'test' AND rez_esc = 99, 5, if(NOT isnan(rez_esc), rez_esc, 0)) AS rez_esc,
       if(lacks_mean, mean_schooling, meaneduc) AS meaneduc,
       if(lacks_mean, mean_schooling ** 2, sqbmeaned) AS sqbmeaned,
       CASE WHEN sqbdependency >= 0 AND NOT isnan(sqbdependency) THEN sqrt(sqbdependency) END AS dependency,
       CASE WHEN edjefe = 'yes' AND edjefa = 'no' OR edjefe = 'no' AND edjefa = 'yes' THEN 1
            WHEN edjefe = 'no' AND edjefa = 'no' THEN 0
            WHEN regexp_full_match(answer, '[0-9]{1,9}') THEN answer::INT END AS house_holder_edu
FROM filled
