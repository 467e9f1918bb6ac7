WITH
-- include: stage_flights
_end AS (SELECT 1)
SELECT arr_iata, flight_date, CAST(count(*) AS BIGINT) AS flights,
    CAST(count(*) FILTER (WHERE flight_status = 'cancelled') AS BIGINT) AS cancelled,
    CAST(count(*) FILTER (WHERE arr_delay_minutes > 0) AS BIGINT) AS delayed,
    avg(arr_delay_minutes) AS avg_delay_minutes, max(arr_delay_minutes) AS max_delay_minutes,
    CAST(count(*) FILTER (WHERE flight_status = 'cancelled') * 100.0 / count(*) AS DOUBLE) AS cancellation_rate_pct,
    CAST(count(*) FILTER (WHERE arr_delay_minutes > 0) * 100.0 / count(*) AS DOUBLE) AS delay_rate_pct
FROM stage_flights
GROUP BY arr_iata, flight_date
