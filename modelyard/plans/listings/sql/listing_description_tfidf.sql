WITH cleaned AS (
    SELECT item_id, translate(lower(replace(coalesce(description, 'name error'), 'İ', 'i̇')), '!@#$_“”¨«»®´·º½¾¿¡§£₤‘’', '') AS text
    FROM listings
), tokenised AS (
    SELECT item_id, [word FOR word IN regexp_extract_all(text, '[\p{L}\p{N}]+')
                     IF word NOT IN ('и', 'в', 'не', 'на', 'с', 'для')] AS words
    FROM cleaned
), terms AS (
    SELECT item_id, unnest(words || [pair[1] || ' ' || pair[2] FOR pair IN list_zip(words, words[2:], true)]) AS term
    FROM tokenised
), kept AS (
    SELECT term, count(DISTINCT item_id) AS holders FROM terms GROUP BY term ORDER BY count(*) DESC, term LIMIT 17000
), weighted AS (
    SELECT item_id, term, (1 + ln(count(*))) * (1 + ln((SELECT count(*) FROM listings) / holders)) AS raw
    FROM terms JOIN kept USING (term) GROUP BY item_id, term, holders
)
SELECT item_id, term, raw / sqrt(sum(raw * raw) OVER (PARTITION BY item_id)) AS weight FROM weighted
