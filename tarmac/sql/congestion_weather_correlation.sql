WITH
-- include: geofence_positions
-- include: weather_observations_dedup
hourly AS (
    SELECT airport_iata, date_trunc('hour', position_timestamp) AS hour_window, count(DISTINCT icao24) AS aircraft
    FROM geofence_positions WHERE position_timestamp IS NOT NULL AND airport_iata IN ('EWR', 'ORD', 'SFO', 'JFK', 'LAX', 'ATL', 'DFW')
    GROUP BY 1, 2
),
cand AS (
    SELECT h.airport_iata, h.hour_window, h.aircraft, w.flight_category,
        row_number() OVER (PARTITION BY h.airport_iata, h.hour_window ORDER BY w.obs_timestamp DESC) AS rn
    FROM hourly h
    JOIN weather_observations_dedup w
        ON w.icao_id = 'K' || h.airport_iata
        AND w.obs_timestamp BETWEEN h.hour_window - INTERVAL 3 HOUR AND h.hour_window
),
rows AS (
    SELECT airport_iata, CAST(aircraft AS DOUBLE) AS n,
        CAST(CASE flight_category WHEN 'VFR' THEN 1 WHEN 'MVFR' THEN 2 WHEN 'IFR' THEN 3 WHEN 'LIFR' THEN 4 END AS DOUBLE) AS r
    FROM cand WHERE rn = 1
)
SELECT airport_iata, CAST(count(*) AS BIGINT) AS hours,
    CASE WHEN count(*) >= 2 AND var_pop(n) > 0 AND var_pop(r) > 0 THEN corr(n, r) END AS correlation
FROM rows WHERE r IS NOT NULL
GROUP BY airport_iata
