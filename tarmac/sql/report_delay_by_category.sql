WITH
-- include: mart_weather_impact
_end AS (SELECT 1)
SELECT flight_category, CAST(sum(delay_minutes) AS BIGINT) AS total_delay_minutes, CAST(count(*) AS BIGINT) AS rows,
    avg(delay_minutes) AS avg_delay_minutes
FROM mart_weather_impact
WHERE airport_iata IN ('EWR', 'ORD', 'SFO', 'JFK', 'LAX', 'ATL', 'DFW')
GROUP BY flight_category
