WITH
-- include: stage_weather
ranked AS (
    SELECT icao_id, obs_timestamp, flight_category, temp_c, wind_speed_knots, visibility, fetched_at,
        count(*) OVER (PARTITION BY icao_id, obs_timestamp) AS fetches,
        row_number() OVER (PARTITION BY icao_id, obs_timestamp ORDER BY fetched_at DESC,
            icao_id DESC NULLS LAST, obs_timestamp DESC NULLS LAST, flight_category DESC NULLS LAST,
            temp_c DESC NULLS LAST, wind_speed_knots DESC NULLS LAST, visibility DESC NULLS LAST,
            fetched_at DESC NULLS LAST) AS rn
    FROM stage_weather
)
SELECT icao_id, obs_timestamp, flight_category, temp_c, wind_speed_knots, visibility, fetched_at,
    CAST(fetches AS BIGINT) AS fetches
FROM ranked WHERE rn = 1
