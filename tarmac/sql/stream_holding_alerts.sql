WITH
-- include: geofence_positions
holding AS (
    SELECT airport_iata, date_trunc('hour', position_timestamp) AS hour_window, icao24, position_timestamp
    FROM geofence_positions
    WHERE position_timestamp IS NOT NULL AND on_ground = false AND baro_altitude < 3000 AND abs(vertical_rate) < 2.0
)
SELECT airport_iata, hour_window, CAST(count(DISTINCT icao24) AS BIGINT) AS holding_aircraft,
    min(position_timestamp) AS first_seen
FROM holding
GROUP BY airport_iata, hour_window
HAVING count(DISTINCT icao24) >= 2
