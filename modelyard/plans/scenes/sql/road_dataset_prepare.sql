WITH files AS (
    SELECT path, CASE string_split(path, '/')[2] WHEN 'stills' THEN 'still' WHEN 'testing' THEN 'test' ELSE 'mask' END AS kind,
           coalesce(height = 19 AND width = 62 AND channels = 3 AND len(pixels) = 3534, false) AS has_shape,
           list_zip(pixels[1:-:3], pixels[2:-:3], pixels[3:-:3]) AS colours
    FROM scene_files WHERE regexp_matches(path, '^road/(stills|testing|masks)/') AND ends_with(path, '.png')
), judged AS (
    SELECT *, CASE WHEN NOT has_shape THEN 'wrong_shape'
                   WHEN kind = 'mask'
                        AND NOT list_bool_and([rgb[1] IN (0, 255) AND rgb[2] = 0 AND rgb[3] IN (0, 255) FOR rgb IN colours])
                   THEN 'bad_colour'
                   ELSE 'ok' END AS status
    FROM files
)
SELECT path, kind, status, if(kind = 'mask' AND status = 'ok', [(rgb[3] = 0)::INT FOR rgb IN colours], NULL) AS classes
FROM judged
