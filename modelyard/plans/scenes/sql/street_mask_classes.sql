WITH masks AS (
    SELECT path, pixels, coalesce(height = 36 AND width = 48 AND channels = 3 AND len(pixels) = 5184, false) AS accepted
    FROM scene_files WHERE starts_with(path, 'street/masks/') AND ends_with(path, '.png')
), palette AS (
    -- Each class colour as three digits: red, green and blue in units of 64.
    SELECT unnest(range(32))::INT AS class, unnest(string_split(
        '121 302 023 021 200 102 103 321 332 112 203 301 221 303 211 132 '
        || '110 212 223 003 322 222 123 001 011 312 220 323 101 330 000 130', ' ')) AS units
), cells AS (
    SELECT path, unnest(range(1728)) AS place,
           unnest(pixels[1:-:3]) AS red, unnest(pixels[2:-:3]) AS green, unnest(pixels[3:-:3]) AS blue
    FROM masks WHERE accepted
), converted AS (
    SELECT path, list(coalesce(class, 30) ORDER BY place) AS classes, (count(*) - count(class))::INT AS unknown_count
    FROM cells LEFT JOIN palette ON red = 64 * units[1]::INT AND green = 64 * units[2]::INT AND blue = 64 * units[3]::INT
    GROUP BY path
)
SELECT path, accepted, classes, unknown_count FROM masks LEFT JOIN converted USING (path)
