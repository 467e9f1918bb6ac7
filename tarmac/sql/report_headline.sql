WITH
-- include: mart_flight_details
_end AS (SELECT 1)
SELECT CAST(count(*) AS BIGINT) AS total_rows, avg(arr_delay_minutes) AS avg_delay_minutes,
    CAST(CASE WHEN count(*) > 0 THEN count(*) FILTER (WHERE flight_status = 'cancelled') * 100.0 / count(*) END AS DOUBLE)
        AS cancellation_rate_pct
FROM mart_flight_details
WHERE arr_iata IN ('EWR', 'ORD', 'SFO', 'JFK', 'LAX', 'ATL', 'DFW')
