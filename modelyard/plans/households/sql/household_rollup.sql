WITH repaired AS (
    SELECT * REPLACE (if(split = 'test' AND rez_esc = 99, 5, if(NOT isnan(rez_esc), rez_esc, 0)) AS rez_esc),
           escolari / nullif(age, 0) AS escolari_age
    FROM household_members
), households AS (
    SELECT split, idhogar, avg(rez_esc) AS rez_esc_mean, avg(dis) AS dis_mean,
           avg(COLUMNS('^(male|female|estadocivil\d|parentesco([2-9]|1\d)|instlevel\d)$')) AS "\1_mean",
           avg(escolari) AS escolari_mean, max(escolari)::DOUBLE AS escolari_max,
           min(escolari)::DOUBLE AS escolari_min, coalesce(sum(escolari), 0)::DOUBLE AS escolari_sum,
           avg(age) AS age_mean, max(age)::DOUBLE AS age_max,
           min(age)::DOUBLE AS age_min, coalesce(sum(age), 0)::DOUBLE AS age_sum,
           avg(escolari_age) AS escolari_age_mean, max(escolari_age) AS escolari_age_max,
           min(escolari_age) AS escolari_age_min, coalesce(sum(escolari_age), 0) AS escolari_age_sum
    FROM repaired GROUP BY split, idhogar
)
SELECT id, households.* EXCLUDE (split, idhogar) FROM household_members JOIN households USING (split, idhogar)
