WITH derived AS (
    SELECT passengerid, CASE sex WHEN 'male' THEN 1 WHEN 'female' THEN 0 END AS sex, sibsp, parch,
           if(isfinite(fare), fare, avg(fare) FILTER (isfinite(fare)) OVER ()) AS fare, sibsp + parch + 1 AS size
    FROM passengers
), numbers AS (
    SELECT passengerid,
           unnest(['sex', 'sibsp', 'parch', 'fare', 'family_size', 'singleton', 'small_family', 'large_family']) AS feature,
           unnest([sex, sibsp, parch, fare, size, (size = 1)::INT, (size BETWEEN 2 AND 4)::INT, (size >= 5)::INT]) AS number
    FROM derived
)
SELECT passengerid, feature, number / nullif(max(number) OVER (PARTITION BY feature), 0) AS value FROM numbers
UNION ALL
SELECT passengerid, unnest([
    'pclass_' || pclass,
    'embarked_' || coalesce(embarked, 'S'),
    'cabin_' || coalesce(nullif(cabin, '')[1], 'U'),
    'ticket_' || coalesce([token FOR token IN regexp_extract_all(translate(ticket, './', ''), '[^\t-\r\x{85}\p{Z}]+')
                           IF NOT regexp_full_match(token, '[0-9]+')][1], 'XXX')
]), 1 FROM passengers
