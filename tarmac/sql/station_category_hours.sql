WITH
-- include: weather_observations_dedup
obs AS (
    SELECT icao_id, obs_timestamp, flight_category,
        lead(obs_timestamp) OVER (PARTITION BY icao_id ORDER BY obs_timestamp) AS next_obs
    FROM weather_observations_dedup
    WHERE icao_id IN ('KEWR', 'KORD', 'KSFO', 'KJFK', 'KLAX', 'KATL', 'KDFW') AND obs_timestamp IS NOT NULL
)
SELECT icao_id, flight_category,
    sum(coalesce(date_diff('second', obs_timestamp, next_obs), 0)) / 3600.0 AS hours,
    CAST(count(*) AS BIGINT) AS observations
FROM obs
GROUP BY icao_id, flight_category
