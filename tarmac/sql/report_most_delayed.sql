WITH
-- include: mart_flight_details
_end AS (SELECT 1)
SELECT flight_iata, airline_iata, dep_iata, arr_iata, arr_delay_minutes, weather_category, flight_date
FROM mart_flight_details
WHERE arr_iata IN ('EWR', 'ORD', 'SFO', 'JFK', 'LAX', 'ATL', 'DFW') AND arr_delay_minutes > 0
ORDER BY arr_delay_minutes DESC NULLS LAST, flight_date DESC NULLS LAST, flight_iata ASC NULLS LAST,
    dep_iata ASC NULLS LAST, weather_category ASC NULLS LAST, airline_iata ASC NULLS LAST
LIMIT 20
