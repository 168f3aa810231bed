WITH numbered AS (
    SELECT path, pixels, string_split(path, '/')[2] AS kind,
           row_number() OVER (PARTITION BY kind ORDER BY regexp_extract(path, '[0-9]+')::BIGINT, path) - 1 AS sheet_no
    FROM scene_files
    WHERE regexp_full_match(path, 'street/(masks|stills)/frame_[0-9]{1,18}\.png')
      AND height = 36 AND width = 48 AND channels = 3 AND len(pixels) = 5184
)
SELECT mask.sheet_no, mask.path AS mask_path, still.path AS still_path,
       if(still.path IS NULL, NULL,
          flatten([mask.pixels[start:start + 143] || still.pixels[start:start + 143] FOR start IN range(1, 5184, 144)])
       )::INT[] AS pixels
FROM numbered mask LEFT JOIN numbered still ON still.kind = 'stills' AND still.sheet_no = mask.sheet_no
WHERE mask.kind = 'masks'
