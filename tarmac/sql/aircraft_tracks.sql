WITH
-- include: stage_positions
stamps AS (
    SELECT icao24, position_timestamp, count(*) AS n, min(baro_altitude) AS min_alt,
        bool_or(coalesce(on_ground, false)) AS ground
    FROM stage_positions WHERE position_timestamp IS NOT NULL
    GROUP BY icao24, position_timestamp
),
gaps AS (
    SELECT *, CASE WHEN lag(position_timestamp) OVER w IS NULL
            OR date_diff('second', lag(position_timestamp) OVER w, position_timestamp) > 600 THEN 1 ELSE 0 END AS s
    FROM stamps WINDOW w AS (PARTITION BY icao24 ORDER BY position_timestamp)
),
runs AS (SELECT *, sum(s) OVER (PARTITION BY icao24 ORDER BY position_timestamp) AS track FROM gaps)
SELECT icao24, min(position_timestamp) AS track_start, max(position_timestamp) AS track_end,
    CAST(count(*) AS BIGINT) AS sightings, CAST(sum(n) AS BIGINT) AS rows, min(min_alt) AS min_baro_altitude,
    bool_or(ground) AS touched_ground
FROM runs
GROUP BY icao24, track
