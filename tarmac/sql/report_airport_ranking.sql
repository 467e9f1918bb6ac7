WITH
-- include: mart_flight_details
per_airport AS (
    SELECT arr_iata AS airport_iata, CAST(count(*) AS BIGINT) AS rows, avg(arr_delay_minutes) AS avg_delay_minutes,
        count(*) FILTER (WHERE flight_status = 'cancelled') * 100.0 / count(*) AS cancellation_rate_pct
    FROM mart_flight_details
    WHERE arr_iata IN ('EWR', 'ORD', 'SFO', 'JFK', 'LAX', 'ATL', 'DFW')
    GROUP BY arr_iata
)
SELECT airport_iata, rows, avg_delay_minutes, CAST(cancellation_rate_pct AS DOUBLE) AS cancellation_rate_pct,
    CAST(CASE WHEN avg_delay_minutes IS NOT NULL
        THEN dense_rank() OVER (ORDER BY avg_delay_minutes DESC NULLS LAST) END AS INTEGER) AS delay_rank
FROM per_airport
