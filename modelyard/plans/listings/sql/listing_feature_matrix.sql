WITH dense AS (
    WITH prepared AS (
        SELECT *, CASE WHEN isfinite(price) AND price + 0.001 > 0 THEN ln(price + 0.001) END AS logarithm,
               printf('%.1f', if(image_top_1 IS NULL OR isnan(image_top_1), -999, image_top_1)) AS picture_class
        FROM listings
    )
    SELECT item_id, coalesce(logarithm, avg(logarithm) OVER ()) AS log_price,
           (isodow(activation_date) - 1)::INT AS weekday, week(activation_date)::INT AS week,
           day(activation_date)::INT AS day,
           dense_rank() OVER (ORDER BY coalesce(user_id, 'nan')) - 1 AS user_id_code,
           dense_rank() OVER (ORDER BY coalesce(region, 'nan')) - 1 AS region_code,
           dense_rank() OVER (ORDER BY coalesce(city, 'nan')) - 1 AS city_code,
           dense_rank() OVER (ORDER BY coalesce(parent_category_name, 'nan')) - 1 AS parent_category_name_code,
           dense_rank() OVER (ORDER BY coalesce(category_name, 'nan')) - 1 AS category_name_code,
           dense_rank() OVER (ORDER BY coalesce(user_type, 'nan')) - 1 AS user_type_code,
           dense_rank() OVER (ORDER BY picture_class) - 1 AS image_top_1_code,
           dense_rank() OVER (ORDER BY coalesce(param_1, 'nan')) - 1 AS param_1_code,
           dense_rank() OVER (ORDER BY coalesce(param_2, 'nan')) - 1 AS param_2_code,
           dense_rank() OVER (ORDER BY coalesce(param_3, 'nan')) - 1 AS param_3_code
    FROM prepared
), stats AS (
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
), numbers AS (
    SELECT item_id, feature_name, value, list_position([
               'log_price', 'weekday', 'week', 'day', 'user_id_code', 'region_code', 'city_code',
               'parent_category_name_code', 'category_name_code', 'user_type_code', 'image_top_1_code', 'param_1_code',
               'param_2_code', 'param_3_code', 'title_words', 'title_unique', 'title_unique_percent',
               'description_words', 'description_unique', 'description_unique_percent', 'description_punctuation'
           ], feature_name) - 1 AS feature_index
    FROM (SELECT item_id, COLUMNS(* EXCLUDE (item_id, title_clean, description_clean))::DOUBLE
          FROM dense JOIN stats USING (item_id))
    UNPIVOT INCLUDE NULLS (value FOR feature_name IN (COLUMNS(* EXCLUDE item_id)))
), texts AS (
    SELECT item_id, kind, regexp_extract_all(translate(lower(replace(coalesce(text, 'name error'), 'İ', 'i̇')),
                                                       '!@#$_“”¨«»®´·º½¾¿¡§£₤‘’', ''), '[\p{L}\p{N}]+') AS found
    FROM (SELECT item_id, title, description FROM listings) UNPIVOT INCLUDE NULLS (text FOR kind IN (title, description))
), stop AS (
    SELECT list(word) AS stop_words FROM (
        SELECT word FROM (SELECT unnest(found) AS word FROM texts WHERE kind = 'description')
        GROUP BY word ORDER BY count(*) DESC, word LIMIT 20)
), tokenised AS (
    SELECT item_id, kind, [word FOR word IN found
                           IF NOT list_contains(stop_words, word) AND (kind = 'description' OR length(word) > 1)] AS words
    FROM texts, stop
), terms AS (
    SELECT item_id, kind, unnest(words || [pair[1] || ' ' || pair[2] FOR pair IN list_zip(words, words[2:], true)]) AS term
    FROM tokenised
), kept AS (
    SELECT kind, term, count(DISTINCT item_id) AS holders FROM terms GROUP BY kind, term
    QUALIFY kind = 'title' OR row_number() OVER (PARTITION BY kind ORDER BY count(*) DESC, term) <= 17000
), counted AS (
    SELECT item_id, kind, term, feature_index, count(*) AS occurrences,
           (1 + ln(count(*))) * (1 + ln((SELECT count(*) FROM listings) / holders)) AS raw
    FROM terms JOIN (SELECT *, 20 + row_number() OVER (ORDER BY kind, term) AS feature_index FROM kept) USING (kind, term)
    GROUP BY item_id, kind, term, feature_index, holders
), cells AS (
    SELECT item_id, feature_index, feature_name, value FROM numbers WHERE value IS DISTINCT FROM 0
    UNION ALL
    SELECT item_id, feature_index, kind || '__' || term,
           if(kind = 'title', occurrences, raw / sqrt(sum(raw * raw) OVER (PARTITION BY item_id, kind)))
    FROM counted
)
SELECT item_id, split, feature_index, feature_name, value FROM cells JOIN listings USING (item_id)
