WITH cleaned AS (
    SELECT item_id, description,
           [coalesce(trim(regexp_replace(translate(lower(replace(text, 'İ', 'i̇')), '!@#$_“”¨«»®´·º½¾¿¡§£₤‘’', ''),
                                         '[\t-\r\x{85}\p{Z}]+', ' ', 'g'), ' '), 'name error')
            FOR text IN [title, description]] AS texts
    FROM listings
), counted AS (
    SELECT *, [regexp_extract_all(text, '[^ ]+') FOR text IN texts] AS words FROM cleaned
)
SELECT item_id, texts[1] AS title_clean, texts[2] AS description_clean,
       len(words[1])::INT AS title_words, list_unique(words[1])::INT AS title_unique,
       100 * title_unique / nullif(title_words, 0) AS title_unique_percent,
       len(words[2])::INT AS description_words, list_unique(words[2])::INT AS description_unique,
       100 * description_unique / nullif(description_words, 0) AS description_unique_percent,
       coalesce(len(regexp_extract_all(description, '[[:punct:]]')), 0)::INT AS description_punctuation
FROM counted
