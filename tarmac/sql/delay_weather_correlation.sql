WITH
-- include: flights_asof_weather
rows AS (
    SELECT arr_iata, CAST(arr_delay_minutes AS DOUBLE) AS d,
        CAST(CASE flight_category WHEN 'VFR' THEN 1 WHEN 'MVFR' THEN 2 WHEN 'IFR' THEN 3 WHEN 'LIFR' THEN 4 END AS DOUBLE) AS r
    FROM flights_asof_weather
    WHERE arr_iata IN ('EWR', 'ORD', 'SFO', 'JFK', 'LAX', 'ATL', 'DFW') AND arr_delay_minutes IS NOT NULL AND flight_category IN ('VFR', 'MVFR', 'IFR', 'LIFR')
)
SELECT arr_iata, CAST(count(*) AS BIGINT) AS pairs,
    CASE WHEN count(*) >= 2 AND var_pop(d) > 0 AND var_pop(r) > 0 THEN corr(d, r) END AS correlation
FROM rows
GROUP BY arr_iata
