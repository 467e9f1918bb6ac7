WITH
-- include: stage_flights
_end AS (SELECT 1)
SELECT dep_iata, arr_iata, CAST(count(*) AS BIGINT) AS flights, avg(arr_delay_minutes) AS avg_delay_minutes,
    CAST(count(*) FILTER (WHERE flight_status = 'cancelled') * 100.0 / count(*) AS DOUBLE) AS cancellation_rate_pct,
    avg(duration_minutes) AS avg_duration_minutes
FROM stage_flights
GROUP BY dep_iata, arr_iata
