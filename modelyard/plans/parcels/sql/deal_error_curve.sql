SELECT row_number() OVER (ORDER BY logerror, parcelid) - 1 AS position, parcelid, logerror
FROM parcel_deals WHERE isfinite(logerror)
