WITH titled AS (
    SELECT *,
           regexp_replace(string_split(string_split(name, ',')[2], '.')[1],
                          '^[\t-\r\x{85}\p{Z}]+|[\t-\r\x{85}\p{Z}]+$', '', 'g') AS title,
           CASE WHEN title IN ('Capt', 'Col', 'Major', 'Dr', 'Rev') THEN 'Officer'
                WHEN title IN ('Jonkheer', 'Don', 'Sir', 'the Countess', 'Dona', 'Lady') THEN 'Royalty'
                WHEN title IN ('Mme', 'Ms', 'Mrs') THEN 'Mrs'
                WHEN title IN ('Mlle', 'Miss') THEN 'Miss'
                WHEN title IN ('Mr', 'Master') THEN title END AS title_group
    FROM passengers
), typical (sex, pclass, title_group, typical_age) AS (
    VALUES ('female', 1, 'Miss', 30), ('female', 1, 'Mrs', 45), ('female', 1, 'Officer', 49), ('female', 1, 'Royalty', 39),
           ('female', 2, 'Miss', 20), ('female', 2, 'Mrs', 30), ('female', 3, 'Miss', 18), ('female', 3, 'Mrs', 31),
           ('male', 1, 'Master', 6), ('male', 1, 'Mr', 41.5), ('male', 1, 'Officer', 52), ('male', 1, 'Royalty', 40),
           ('male', 2, 'Master', 2), ('male', 2, 'Mr', 30), ('male', 2, 'Officer', 41.5),
           ('male', 3, 'Master', 6), ('male', 3, 'Mr', 26)
)
SELECT passengerid, title, title_group, if(NOT isnan(age), age, typical_age) AS age
FROM titled LEFT JOIN typical USING (sex, pclass, title_group)
