SELECT year, point, (point - 50) / 100 AS x,
       avg(exp(-pow(((point - 50) / 100 - logerror) / 0.02, 2) / 2) / (0.02 * sqrt(2 * pi()))) AS density
FROM (
    SELECT year(transactiondate)::INT AS year, logerror, unnest(range(101))::INT AS point
    FROM parcel_deals WHERE isfinite(logerror) AND transactiondate IS NOT NULL
)
GROUP BY year, point
