WITH
-- include: mart_weather_impact
_end AS (SELECT 1)
SELECT flight_category, CAST(count(*) AS BIGINT) AS rows
FROM mart_weather_impact
WHERE flight_category IS NOT NULL AND flight_category NOT IN ('VFR', 'MVFR', 'IFR', 'LIFR')
GROUP BY flight_category
