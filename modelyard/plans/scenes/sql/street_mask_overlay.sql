WITH usable AS (
    FROM scene_files WHERE ends_with(path, '.png') AND height = 36 AND width = 48 AND channels = 3 AND len(pixels) = 5184
), pairs AS (
    SELECT still.path, list_zip(still.pixels, mask.pixels) AS cells
    FROM usable still JOIN usable mask ON mask.path = 'street/masks/' || still.path[15:]
    WHERE starts_with(still.path, 'street/stills/')
)
SELECT path, [least(255, cell[1] + cell[2])::INT FOR cell IN cells] AS added,
       [((3 * cell[1] + 7 * cell[2]) // 10)::INT FOR cell IN cells] AS mixed
FROM pairs
