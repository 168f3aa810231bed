WITH kept AS (
    SELECT logerror, quantile_cont(logerror, 0.01) OVER () AS low_limit, quantile_cont(logerror, 0.99) OVER () AS high_limit
    FROM parcel_deals WHERE isfinite(logerror)
    QUALIFY logerror > low_limit + 1e-14 AND logerror < high_limit - 1e-14
), binned AS (
    SELECT low_limit, high_limit, lo, hi,
           if(lo = hi, 0, least(49, floor(50 * (logerror - lo) / (hi - lo) + 1e-9)))::INT AS bin
    FROM (SELECT *, min(logerror) OVER () AS lo, max(logerror) OVER () AS hi FROM kept)
), bins AS (
    SELECT unnest(range(50))::INT AS bin, * FROM (SELECT DISTINCT low_limit, high_limit, lo, hi FROM binned)
)
SELECT bin, lo + bin * (hi - lo) / 50 AS bin_start, lo + (bin + 1) * (hi - lo) / 50 AS bin_end,
       (SELECT count(*) FROM binned WHERE binned.bin = bins.bin) AS deal_count, low_limit, high_limit
FROM bins
