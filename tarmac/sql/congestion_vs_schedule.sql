WITH
-- include: stage_flights
-- include: geofence_positions
deps AS (
    SELECT dep_iata AS airport_iata, date_trunc('hour', dep_scheduled_utc) AS hour, count(*) AS n
    FROM stage_flights WHERE dep_iata IN ('EWR', 'ORD', 'SFO', 'JFK', 'LAX', 'ATL', 'DFW') AND dep_scheduled_utc IS NOT NULL GROUP BY 1, 2
),
arrs AS (
    SELECT arr_iata AS airport_iata, date_trunc('hour', arr_scheduled_utc) AS hour, count(*) AS n
    FROM stage_flights WHERE arr_iata IN ('EWR', 'ORD', 'SFO', 'JFK', 'LAX', 'ATL', 'DFW') AND arr_scheduled_utc IS NOT NULL GROUP BY 1, 2
),
tracked AS (
    SELECT airport_iata, date_trunc('hour', position_timestamp) AS hour, count(DISTINCT icao24) AS n
    FROM geofence_positions WHERE position_timestamp IS NOT NULL AND airport_iata IN ('EWR', 'ORD', 'SFO', 'JFK', 'LAX', 'ATL', 'DFW') GROUP BY 1, 2
),
keys AS (SELECT airport_iata, hour FROM deps UNION SELECT airport_iata, hour FROM arrs UNION SELECT airport_iata, hour FROM tracked)
SELECT k.airport_iata, k.hour, CAST(coalesce(d.n, 0) AS BIGINT) AS scheduled_departures,
    CAST(coalesce(a.n, 0) AS BIGINT) AS scheduled_arrivals, CAST(coalesce(t.n, 0) AS BIGINT) AS tracked_aircraft
FROM keys k
LEFT JOIN deps d USING (airport_iata, hour)
LEFT JOIN arrs a USING (airport_iata, hour)
LEFT JOIN tracked t USING (airport_iata, hour)
