WITH
-- include: stage_flights
own AS (SELECT * FROM stage_flights WHERE cs_flight_iata IS NULL),
pairs AS (
    SELECT i.arr_iata AS airport_iata, date_diff('minute', i.arr_scheduled_utc, o.dep_scheduled_utc) AS layover,
        coalesce(i.flight_status = 'cancelled', false) OR coalesce(o.flight_status = 'cancelled', false) AS cancelled,
        o.dep_delay_minutes - i.arr_delay_minutes AS gained
    FROM own i JOIN own o
        ON i.airline_iata = o.airline_iata AND i.arr_iata = o.dep_iata
        AND o.dep_scheduled_utc >= i.arr_scheduled_utc + INTERVAL 30 MINUTE
        AND o.dep_scheduled_utc < i.arr_scheduled_utc + INTERVAL 4 HOUR
    WHERE i.arr_iata IN ('EWR', 'ORD', 'SFO', 'JFK', 'LAX', 'ATL', 'DFW')
)
SELECT airport_iata, CAST(layover // 15 * 15 AS INTEGER) AS layover_minutes, count(*) AS connections,
    count(*) FILTER (WHERE cancelled) AS cancelled,
    count(*) FILTER (WHERE NOT cancelled AND layover + gained < 30) AS missed
FROM pairs
WHERE cancelled OR gained IS NOT NULL
GROUP BY ALL
