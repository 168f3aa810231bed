WITH files AS (
    SELECT path, pixels, height = 19 AND width = 62 AND channels = 3 AND len(pixels) = 3534 AS has_shape FROM scene_files
)
SELECT still.path, mask.path AS mask_path,
       CASE WHEN mask.path IS NULL THEN 'no_mask' WHEN still.has_shape AND mask.has_shape THEN 'ok' ELSE 'unusable' END AS status,
       if(status = 'ok', flatten([[rgb[3] - 103.939, rgb[2] - 116.779, rgb[1] - 123.68]
                                  FOR rgb IN list_zip(still.pixels[1:-:3], still.pixels[2:-:3], still.pixels[3:-:3])]),
          NULL)::DOUBLE[] AS inputs,
       if(status = 'ok', [(blue > 0)::INT FOR blue IN mask.pixels[3:-:3]], NULL) AS road
FROM files still LEFT JOIN files mask ON mask.path = replace(replace(still.path, 'stills', 'masks'), '_', '_road_')
WHERE regexp_full_match(still.path, 'road/stills/(um|umm|uu)_[0-9]+\.png')
