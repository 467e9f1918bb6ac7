WITH
-- include: stage_positions
-- include: stage_flights
-- include: stage_weather
-- include: mart_airport_delays
-- include: mart_flight_details
-- include: mart_weather_impact
-- include: mart_airport_congestion
checks AS (
    SELECT 'stage_positions' AS model, 'icao24' AS "column", 'not_null' AS "check", count(*) FILTER (WHERE icao24 IS NULL) AS failures FROM stage_positions
    UNION ALL SELECT 'stage_positions', 'position_timestamp', 'not_null', count(*) FILTER (WHERE position_timestamp IS NULL) FROM stage_positions
    UNION ALL SELECT 'stage_flights', 'flight_iata', 'not_null', count(*) FILTER (WHERE flight_iata IS NULL) FROM stage_flights
    UNION ALL SELECT 'stage_flights', 'arr_iata', 'not_null', count(*) FILTER (WHERE arr_iata IS NULL) FROM stage_flights
    UNION ALL SELECT 'stage_flights', 'dep_iata', 'not_null', count(*) FILTER (WHERE dep_iata IS NULL) FROM stage_flights
    UNION ALL SELECT 'stage_weather', 'icao_id', 'not_null', count(*) FILTER (WHERE icao_id IS NULL) FROM stage_weather
    UNION ALL SELECT 'stage_weather', 'obs_timestamp', 'not_null', count(*) FILTER (WHERE obs_timestamp IS NULL) FROM stage_weather
    UNION ALL SELECT 'mart_airport_delays', 'airport_iata', 'not_null', count(*) FILTER (WHERE airport_iata IS NULL) FROM mart_airport_delays
    UNION ALL SELECT 'mart_airport_delays', 'flight_date', 'not_null', count(*) FILTER (WHERE flight_date IS NULL) FROM mart_airport_delays
    UNION ALL SELECT 'mart_airport_delays', 'total_flights', 'not_null', count(*) FILTER (WHERE total_flights IS NULL) FROM mart_airport_delays
    UNION ALL SELECT 'mart_airport_delays', 'cancellation_rate_pct', 'not_null', count(*) FILTER (WHERE cancellation_rate_pct IS NULL) FROM mart_airport_delays
    UNION ALL SELECT 'mart_flight_details', 'flight_date', 'not_null', count(*) FILTER (WHERE flight_date IS NULL) FROM mart_flight_details
    UNION ALL SELECT 'mart_flight_details', 'arr_iata', 'not_null', count(*) FILTER (WHERE arr_iata IS NULL) FROM mart_flight_details
    UNION ALL SELECT 'mart_flight_details', 'airline_iata', 'not_null', count(*) FILTER (WHERE airline_iata IS NULL) FROM mart_flight_details
    UNION ALL SELECT 'mart_weather_impact', 'airport_iata', 'not_null', count(*) FILTER (WHERE airport_iata IS NULL) FROM mart_weather_impact
    UNION ALL SELECT 'mart_weather_impact', 'flight_category', 'not_null', count(*) FILTER (WHERE flight_category IS NULL) FROM mart_weather_impact
    UNION ALL SELECT 'mart_weather_impact', 'weather_severity_rank', 'not_null', count(*) FILTER (WHERE weather_severity_rank IS NULL) FROM mart_weather_impact
    UNION ALL SELECT 'mart_weather_impact', 'flight_category', 'accepted_values',
        count(*) FILTER (WHERE flight_category IS NOT NULL AND flight_category NOT IN ('VFR', 'MVFR', 'IFR', 'LIFR')) FROM mart_weather_impact
    UNION ALL SELECT 'mart_airport_congestion', 'airport_iata', 'not_null', count(*) FILTER (WHERE airport_iata IS NULL) FROM mart_airport_congestion
    UNION ALL SELECT 'mart_airport_congestion', 'hour_window', 'not_null', count(*) FILTER (WHERE hour_window IS NULL) FROM mart_airport_congestion
    UNION ALL SELECT 'mart_airport_congestion', 'aircraft_count', 'not_null', count(*) FILTER (WHERE aircraft_count IS NULL) FROM mart_airport_congestion
)
SELECT model, "column", "check", CAST(failures AS BIGINT) AS failures, failures = 0 AS passed FROM checks
