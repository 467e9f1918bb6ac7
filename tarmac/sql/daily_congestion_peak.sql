WITH
-- include: geofence_positions
hourly AS (
    SELECT airport_iata, date_trunc('hour', position_timestamp) AS hour_window, count(DISTINCT icao24) AS aircraft
    FROM geofence_positions WHERE position_timestamp IS NOT NULL
    GROUP BY 1, 2
),
ranked AS (
    SELECT *, CAST(hour_window AS DATE) AS day,
        row_number() OVER (PARTITION BY airport_iata, CAST(hour_window AS DATE) ORDER BY aircraft DESC, hour_window ASC) AS rn,
        count(*) OVER (PARTITION BY airport_iata, CAST(hour_window AS DATE)) AS hours_observed
    FROM hourly
),
daily AS (
    SELECT airport_iata, CAST(position_timestamp AS DATE) AS day, count(DISTINCT icao24) AS daily_aircraft
    FROM geofence_positions WHERE position_timestamp IS NOT NULL
    GROUP BY 1, 2
)
SELECT r.airport_iata, r.day, r.hour_window AS peak_hour, CAST(r.aircraft AS BIGINT) AS peak_aircraft,
    CAST(r.hours_observed AS BIGINT) AS hours_observed, CAST(d.daily_aircraft AS BIGINT) AS daily_aircraft
FROM ranked r JOIN daily d ON r.airport_iata = d.airport_iata AND r.day = d.day
WHERE r.rn = 1
