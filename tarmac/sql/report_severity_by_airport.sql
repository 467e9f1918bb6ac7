WITH
-- include: mart_weather_impact
_end AS (SELECT 1)
SELECT airport_iata, avg(weather_severity_rank) AS avg_severity_rank, CAST(count(*) AS BIGINT) AS rows,
    CAST(count(*) FILTER (WHERE weather_severity_rank IS NULL) AS BIGINT) AS unranked_rows
FROM mart_weather_impact
WHERE airport_iata IN ('EWR', 'ORD', 'SFO', 'JFK', 'LAX', 'ATL', 'DFW')
GROUP BY airport_iata
