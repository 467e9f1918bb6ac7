WITH
-- include: mart_airport_congestion
_end AS (SELECT 1)
SELECT airport_iata, CAST(sum(aircraft_count) AS BIGINT) AS aircraft_hours,
    CAST(sum(aircraft_airborne) AS BIGINT) AS airborne_hours, CAST(sum(possible_holding) AS BIGINT) AS holding_hours,
    CAST(count(*) AS BIGINT) AS hours
FROM mart_airport_congestion
WHERE airport_iata IN ('EWR', 'ORD', 'SFO', 'JFK', 'LAX', 'ATL', 'DFW')
GROUP BY airport_iata
