WITH
-- include: stage_flights
-- include: stage_positions
_end AS (SELECT 1)
SELECT f.flight_iata, f.dep_scheduled_utc, p.icao24, CAST(count(*) AS BIGINT) AS sightings,
    min(p.position_timestamp) AS first_seen, max(p.position_timestamp) AS last_seen
FROM stage_flights f
JOIN stage_positions p
    ON p.callsign = f.flight_icao AND p.callsign <> ''
    AND p.position_timestamp BETWEEN f.dep_scheduled_utc - INTERVAL 1 HOUR AND f.arr_scheduled_utc + INTERVAL 3 HOUR
GROUP BY f.flight_iata, f.dep_scheduled_utc, p.icao24
