WITH
-- include: mart_flight_details
_end AS (SELECT 1)
SELECT airline_iata, CAST(count(*) AS BIGINT) AS total_flights, avg(arr_delay_minutes) AS avg_delay_minutes,
    CAST(count(*) FILTER (WHERE flight_status = 'cancelled') AS BIGINT) AS cancellations
FROM mart_flight_details
WHERE arr_iata IN ('EWR', 'ORD', 'SFO', 'JFK', 'LAX', 'ATL', 'DFW')
GROUP BY airline_iata
