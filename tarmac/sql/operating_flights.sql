WITH
-- include: stage_flights
copies AS (
    SELECT cs_flight_iata, dep_scheduled_utc, count(*) AS n
    FROM stage_flights WHERE cs_flight_iata IS NOT NULL
    GROUP BY cs_flight_iata, dep_scheduled_utc
)
SELECT o.flight_iata, o.dep_scheduled_utc, o.airline_iata, o.arr_iata, o.arr_delay_minutes, o.flight_status,
    CAST(coalesce(c.n, 0) AS BIGINT) AS codeshares
FROM stage_flights o
LEFT JOIN copies c ON o.flight_iata = c.cs_flight_iata AND o.dep_scheduled_utc IS NOT DISTINCT FROM c.dep_scheduled_utc
WHERE o.cs_flight_iata IS NULL
