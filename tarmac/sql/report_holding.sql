WITH
-- include: mart_airport_congestion
_end AS (SELECT 1)
SELECT airport_iata, airport_name, hour_window, possible_holding, aircraft_airborne,
    CASE WHEN aircraft_airborne <> 0
        THEN round(possible_holding * 100.0 / aircraft_airborne * 10.0) / 10.0 END AS holding_pct
FROM mart_airport_congestion
WHERE airport_iata IN ('EWR', 'ORD', 'SFO', 'JFK', 'LAX', 'ATL', 'DFW') AND possible_holding > 0
