WITH
-- include: stage_flights
f AS (SELECT * FROM stage_flights WHERE arr_iata IN ('EWR', 'ORD', 'SFO', 'JFK', 'LAX', 'ATL', 'DFW') AND flight_date IS NOT NULL),
days AS (SELECT DISTINCT arr_iata, flight_date FROM f)
SELECT d.arr_iata, d.flight_date, CAST(count(*) AS BIGINT) AS flights_7d, avg(f.arr_delay_minutes) AS avg_delay_7d
FROM days d
JOIN f ON f.arr_iata = d.arr_iata AND f.flight_date BETWEEN d.flight_date - 6 AND d.flight_date
GROUP BY d.arr_iata, d.flight_date
