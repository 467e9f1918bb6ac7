WITH
-- include: stage_flights
-- include: weather_observations_dedup
cand AS (
    SELECT f.flight_iata, f.dep_scheduled_utc, w.obs_timestamp, w.flight_category, w.temp_c, w.wind_speed_knots,
        w.visibility,
        row_number() OVER (PARTITION BY f.flight_iata, f.dep_scheduled_utc ORDER BY w.obs_timestamp DESC) AS rn
    FROM stage_flights f
    JOIN weather_observations_dedup w
        ON w.icao_id = 'K' || f.arr_iata
        AND w.obs_timestamp BETWEEN f.arr_scheduled_utc - INTERVAL 3 HOUR AND f.arr_scheduled_utc
)
SELECT f.flight_iata, f.dep_scheduled_utc, f.arr_iata, f.arr_scheduled_utc, f.arr_delay_minutes, f.flight_status,
    c.obs_timestamp, c.flight_category, c.temp_c, c.wind_speed_knots, c.visibility
FROM stage_flights f
LEFT JOIN cand c
    ON c.rn = 1 AND c.flight_iata = f.flight_iata AND c.dep_scheduled_utc IS NOT DISTINCT FROM f.dep_scheduled_utc
