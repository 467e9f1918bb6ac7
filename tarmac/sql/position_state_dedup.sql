SELECT icao24, time_position, max(_fetched_at) AS _fetched_at, CAST(count(*) AS BIGINT) AS sightings,
    CAST(count(DISTINCT CASE WHEN latitude IS NOT NULL AND longitude IS NOT NULL THEN (latitude, longitude) END)
        AS BIGINT) AS positions
FROM position_states
WHERE icao24 IS NOT NULL AND time_position IS NOT NULL
GROUP BY icao24, time_position
