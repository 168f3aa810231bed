WITH stills AS (
    SELECT path, row_number() OVER (ORDER BY path) - 1 AS position FROM scene_files WHERE starts_with(path, 'street/stills/')
), masks AS (
    SELECT path AS label_path, row_number() OVER (ORDER BY path) - 1 AS position
    FROM scene_files
    WHERE starts_with(path, 'street/masks/') AND ends_with(path, '.png')
      AND height = 36 AND width = 48 AND channels = 3 AND len(pixels) = 5184
)
SELECT path, position, label_path, concat_ws(' ', path, label_path) AS line,
       coalesce(string_split(path, '/')[-1] = string_split(label_path, '/')[-1], false) AS names_match
FROM stills LEFT JOIN masks USING (position)
