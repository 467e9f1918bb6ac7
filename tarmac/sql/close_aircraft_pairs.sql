WITH
-- include: stage_positions
spots AS (
    SELECT DISTINCT icao24, position_timestamp AS t, radians(latitude) AS lat, radians(longitude) AS lon, baro_altitude AS h
    FROM stage_positions
    WHERE on_ground = false AND position_timestamp IS NOT NULL AND latitude IS NOT NULL AND longitude IS NOT NULL
        AND baro_altitude IS NOT NULL
),
near AS (
    SELECT a.icao24 AS icao24_a, b.icao24 AS icao24_b, least(a.t, b.t) AS seen,
        2 * 6371000.0 * asin(least(1.0, sqrt(pow(sin((b.lat - a.lat) / 2), 2)
            + cos(a.lat) * cos(b.lat) * pow(sin((b.lon - a.lon) / 2), 2)))) AS meters
    FROM spots a
    JOIN spots b
        ON b.t BETWEEN a.t - INTERVAL 10 SECOND AND a.t + INTERVAL 10 SECOND
        AND a.icao24 < b.icao24 AND abs(a.h - b.h) < 300
)
SELECT icao24_a, icao24_b, date_trunc('hour', seen) AS hour, min(seen) AS first_close,
    count(DISTINCT date_trunc('minute', seen)) AS close_minutes, min(meters) AS closest_meters
FROM near
WHERE meters < 5556
GROUP BY 1, 2, 3
