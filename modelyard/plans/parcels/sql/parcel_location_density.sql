WITH offsets AS (
    SELECT latitude - min(latitude) OVER () AS north, max(latitude) OVER () - min(latitude) OVER () AS height,
           longitude - min(longitude) OVER () AS east, max(longitude) OVER () - min(longitude) OVER () AS width
    FROM parcels WHERE isfinite(latitude) AND isfinite(longitude)
), cells AS (
    SELECT if(height = 0, 0, least(49, floor(50 * north / height)))::INT AS y,
           if(width = 0, 0, least(49, floor(50 * east / width)))::INT AS x
    FROM offsets
)
SELECT coalesce(y, -1) AS latitude_bin, coalesce(x, -1) AS longitude_bin, count(*) AS parcel_count
FROM cells GROUP BY GROUPING SETS ((y, x), (y), (x))
