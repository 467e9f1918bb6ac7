WITH
-- include: geofence_positions
stamps AS (
    SELECT airport_iata, icao24, position_timestamp,
        bool_or(coalesce(on_ground = false AND baro_altitude < 3000 AND abs(vertical_rate) < 2.0, false)) AS hold
    FROM geofence_positions WHERE position_timestamp IS NOT NULL
    GROUP BY airport_iata, icao24, position_timestamp
),
prev AS (
    SELECT *, lag(position_timestamp) OVER w AS prev_ts, lag(hold) OVER w AS prev_hold
    FROM stamps WINDOW w AS (PARTITION BY airport_iata, icao24 ORDER BY position_timestamp)
),
starts AS (
    SELECT *, CASE WHEN prev_ts IS NULL OR NOT prev_hold OR date_diff('second', prev_ts, position_timestamp) > 300
        THEN 1 ELSE 0 END AS s
    FROM prev WHERE hold
),
runs AS (SELECT *, sum(s) OVER (PARTITION BY airport_iata, icao24 ORDER BY position_timestamp) AS ep FROM starts)
SELECT airport_iata, icao24, min(position_timestamp) AS started, max(position_timestamp) AS ended,
    date_diff('second', min(position_timestamp), max(position_timestamp)) / 60.0 AS minutes,
    CAST(count(*) AS BIGINT) AS sightings
FROM runs
GROUP BY airport_iata, icao24, ep
HAVING count(*) >= 2
