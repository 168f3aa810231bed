WITH cleaned AS (
    SELECT item_id, translate(lower(replace(coalesce(title, 'name error'), 'İ', 'i̇')), '!@#$_“”¨«»®´·º½¾¿¡§£₤‘’', '') AS text
    FROM listings
), tokenised AS (
    SELECT item_id, [word FOR word IN regexp_extract_all(text, '[\p{L}\p{N}]{2,}')
                     IF word NOT IN ('и', 'в', 'не', 'на', 'с', 'для')] AS words
    FROM cleaned
), terms AS (
    SELECT item_id, unnest(words || [pair[1] || ' ' || pair[2] FOR pair IN list_zip(words, words[2:], true)]) AS term
    FROM tokenised
)
SELECT item_id, term, dense_rank() OVER (ORDER BY term) - 1 AS term_index, count(*)::INT AS term_count
FROM terms GROUP BY item_id, term
