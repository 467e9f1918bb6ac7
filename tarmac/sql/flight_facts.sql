WITH
-- include: stage_flights
-- include: match_tracks_to_flights
-- include: detected_landings
copies AS (
    SELECT cs_flight_iata, dep_scheduled_utc, count(*) AS n FROM stage_flights WHERE cs_flight_iata IS NOT NULL GROUP BY ALL
),
observed AS (
    SELECT icaoId[2:] AS airport, epoch_ms(obsTime * 1000) AS t,
        max(CASE fltCat WHEN 'VFR' THEN 1 WHEN 'MVFR' THEN 2 WHEN 'IFR' THEN 3 WHEN 'LIFR' THEN 4 END) AS severity
    FROM weather_reports WHERE icaoId LIKE 'K%' AND obsTime IS NOT NULL GROUP BY ALL
),
flown AS (
    SELECT * FROM match_tracks_to_flights WHERE icao24 <> '000000'
    QUALIFY row_number() OVER (PARTITION BY flight_iata, dep_scheduled_utc ORDER BY sightings DESC, icao24) = 1
)
SELECT f.flight_iata, f.dep_scheduled_utc, f.airline_iata, f.dep_iata, f.arr_iata, f.arr_scheduled_utc, f.flight_status,
    f.dep_delay_minutes, f.arr_delay_minutes, CAST(coalesce(c.n, 0) AS BIGINT) AS codeshares,
    (['VFR', 'MVFR', 'IFR', 'LIFR'])[(
        SELECT arg_max(coalesce(o.severity, 0), o.t) FROM observed o
        WHERE o.airport = f.dep_iata AND o.t BETWEEN f.dep_scheduled_utc - INTERVAL 3 HOUR AND f.dep_scheduled_utc
    )] AS dep_flight_category,
    (['VFR', 'MVFR', 'IFR', 'LIFR'])[(
        SELECT arg_max(coalesce(o.severity, 0), o.t) FROM observed o
        WHERE o.airport = f.arr_iata AND o.t BETWEEN f.arr_scheduled_utc - INTERVAL 3 HOUR AND f.arr_scheduled_utc
    )] AS arr_flight_category,
    m.icao24, m.sightings, m.first_seen, m.last_seen,
    (
        SELECT min(l.landed_at) FROM detected_landings l
        WHERE l.icao24 = m.icao24 AND l.airport_iata = f.arr_iata
            AND l.landed_at BETWEEN f.dep_scheduled_utc AND f.arr_scheduled_utc + INTERVAL 3 HOUR
    ) AS landed_at
FROM stage_flights f
LEFT JOIN copies c ON c.cs_flight_iata = f.flight_iata AND c.dep_scheduled_utc IS NOT DISTINCT FROM f.dep_scheduled_utc
LEFT JOIN flown m ON m.flight_iata = f.flight_iata AND m.dep_scheduled_utc = f.dep_scheduled_utc
WHERE f.cs_flight_iata IS NULL
