WITH
-- include: geofence_positions
stamps AS (
    SELECT airport_iata, icao24, position_timestamp, bool_or(on_ground) AS ground
    FROM geofence_positions WHERE position_timestamp IS NOT NULL AND on_ground IS NOT NULL
    GROUP BY airport_iata, icao24, position_timestamp
),
prev AS (
    SELECT *, lag(position_timestamp) OVER w AS prev_ts, lag(ground) OVER w AS prev_ground
    FROM stamps WINDOW w AS (PARTITION BY airport_iata, icao24 ORDER BY position_timestamp)
)
SELECT airport_iata, icao24, position_timestamp AS landed_at, prev_ts AS airborne_at
FROM prev
WHERE ground AND prev_ground = false AND date_diff('second', prev_ts, position_timestamp) <= 600
