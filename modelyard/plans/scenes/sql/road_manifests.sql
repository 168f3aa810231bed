WITH usable AS (
    SELECT path FROM scene_files WHERE ends_with(path, '.png') AND height = 19 AND width = 62 AND channels = 3 AND len(pixels) = 3534
), ranked AS (
    SELECT path, string_split(path, '/')[2] AS kind, regexp_extract(path, '/(um|umm|uu)_', 1) AS category,
           row_number() OVER (PARTITION BY kind, category ORDER BY path) AS place
    FROM usable WHERE regexp_matches(path, '^road/(stills|masks)/(um|umm|uu)_')
)
SELECT still.path, 'train' AS manifest, row_number() OVER (ORDER BY still.category, still.place) - 1 AS position,
       mask.path AS label_path
FROM ranked still LEFT JOIN ranked mask ON mask.kind = 'masks' AND mask.category = still.category AND mask.place = still.place
WHERE still.kind = 'stills'
UNION ALL
SELECT path, 'test', row_number() OVER (ORDER BY path) - 1, 'road/testing/umm_road_000000.png'
FROM usable WHERE starts_with(path, 'road/testing/')
