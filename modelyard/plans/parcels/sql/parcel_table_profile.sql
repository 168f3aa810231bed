WITH maxima AS (
    SELECT 'parcels' AS table_name, *
    FROM (SELECT count(*) AS row_count, max(if(isnan(COLUMNS(*)), NULL, COLUMNS(*)))
          FROM (SELECT TRY_CAST(COLUMNS(*) AS DOUBLE) FROM parcels))
    UNPIVOT INCLUDE NULLS (largest FOR column_name IN (COLUMNS(* EXCLUDE (row_count))))
    UNION ALL
    SELECT 'parcel_deals', *
    FROM (SELECT count(*) AS row_count, max(if(isnan(COLUMNS(*)), NULL, COLUMNS(*)))
          FROM (SELECT TRY_CAST(COLUMNS(*) AS DOUBLE) FROM parcel_deals))
    UNPIVOT INCLUDE NULLS (largest FOR column_name IN (COLUMNS(* EXCLUDE (row_count))))
)
SELECT table_name, column_name, (ordinal_position - 1)::INT AS position,
       replace(lower(data_type), 'varchar', 'string').replace('integer', 'int') AS data_type, row_count,
       count(*) OVER (PARTITION BY table_name)::INT AS column_count,
       if(data_type IN ('BIGINT', 'INTEGER', 'DOUBLE'), largest, NULL) AS max_value
FROM information_schema.columns JOIN maxima USING (table_name, column_name)
