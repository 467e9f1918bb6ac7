WITH
-- include: stage_flights
-- include: weather_observations_dedup
cand AS (
    SELECT f.flight_iata, f.dep_scheduled_utc, w.flight_category, w.temp_c, w.wind_speed_knots,
        row_number() OVER (PARTITION BY f.flight_iata, f.dep_scheduled_utc ORDER BY w.obs_timestamp DESC) AS rn
    FROM stage_flights f
    JOIN weather_observations_dedup w
        ON w.icao_id = 'K' || f.arr_iata
        AND w.obs_timestamp BETWEEN f.arr_scheduled_utc - INTERVAL 3 HOUR AND f.arr_scheduled_utc
),
rows AS (
    SELECT f.*, c.flight_category, c.temp_c, c.wind_speed_knots
    FROM stage_flights f
    LEFT JOIN cand c
        ON c.rn = 1 AND c.flight_iata = f.flight_iata AND c.dep_scheduled_utc IS NOT DISTINCT FROM f.dep_scheduled_utc
)
SELECT arr_iata AS airport_iata, flight_date, flight_category AS weather_category,
    CAST(count(*) AS BIGINT) AS total_flights,
    CAST(count(*) FILTER (WHERE flight_status = 'cancelled') AS BIGINT) AS cancelled_flights,
    CAST(count(*) FILTER (WHERE arr_delay_minutes > 0) AS BIGINT) AS delayed_flights,
    round(avg(arr_delay_minutes) * 100.0) / 100.0 AS avg_delay_minutes,
    max(arr_delay_minutes) AS max_delay_minutes,
    round(count(*) FILTER (WHERE flight_status = 'cancelled') * 100.0 / count(*) * 100.0) / 100.0 AS cancellation_rate_pct,
    round(count(*) FILTER (WHERE arr_delay_minutes > 0) * 100.0 / count(*) * 100.0) / 100.0 AS delay_rate_pct,
    round(CAST(sum(CAST(temp_c AS DECIMAL(30,9))) AS DOUBLE) / count(temp_c) * 10.0) / 10.0 AS avg_temp_c,
    round(avg(wind_speed_knots) * 10.0) / 10.0 AS avg_wind_speed_knots
FROM rows
GROUP BY 1, 2, 3
