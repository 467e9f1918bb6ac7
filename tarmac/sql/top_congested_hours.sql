WITH
-- include: geofence_positions
hourly AS (
    SELECT airport_iata, date_trunc('hour', position_timestamp) AS hour_window, count(DISTINCT icao24) AS aircraft
    FROM geofence_positions WHERE position_timestamp IS NOT NULL
    GROUP BY 1, 2
)
SELECT CAST(row_number() OVER (ORDER BY aircraft DESC, hour_window DESC, airport_iata ASC) AS INTEGER) AS rank,
    airport_iata, hour_window, CAST(aircraft AS BIGINT) AS aircraft
FROM hourly
ORDER BY aircraft DESC, hour_window DESC, airport_iata ASC
LIMIT 10
