WITH ranked AS (
    SELECT *, row_number() OVER (PARTITION BY icaoId ORDER BY obsTime DESC NULLS LAST, _fetched_at DESC,
        fltCat DESC NULLS LAST, temp DESC NULLS LAST, visib DESC NULLS LAST) AS rn
    FROM weather_reports WHERE icaoId IS NOT NULL
)
SELECT icaoId AS icao_id, epoch_ms(obsTime * 1000) AS obs_timestamp, fltCat AS flight_category, temp AS temp_c,
    visib AS visibility, CAST(_fetched_at AS TIMESTAMP) AS fetched_at
FROM ranked WHERE rn = 1
