WITH
-- include: geofence_positions
_end AS (SELECT 1)
SELECT airport_iata, icao24, position_timestamp, baro_altitude, vertical_rate
FROM geofence_positions
WHERE on_ground = false AND baro_altitude < 3000 AND abs(vertical_rate) < 2.0
