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
    SELECT term, count(*) AS occurrences, count(DISTINCT item_id) AS listing_count
    FROM terms GROUP BY term ORDER BY occurrences DESC, term LIMIT 17000
)
SELECT term, (row_number() OVER (ORDER BY term) - 1)::INT AS term_index, occurrences, listing_count FROM kept
