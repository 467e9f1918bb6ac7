WITH
-- include: stage_flights
ranked AS (
    SELECT icaoId AS station, epoch_ms(obsTime * 1000) AS t,
        max(CASE fltCat WHEN 'VFR' THEN 1 WHEN 'MVFR' THEN 2 WHEN 'IFR' THEN 3 WHEN 'LIFR' THEN 4 END) AS severity
    FROM weather_reports
    WHERE icaoId IN ('KEWR', 'KORD', 'KSFO', 'KJFK', 'KLAX', 'KATL', 'KDFW') AND obsTime IS NOT NULL
        AND fltCat IN ('VFR', 'MVFR', 'IFR', 'LIFR')
    GROUP BY 1, 2
),
marked AS (
    SELECT *, lead(t) OVER w AS next_t,
        CASE WHEN lag(severity) OVER w = severity AND t - lag(t) OVER w <= INTERVAL 3 HOUR THEN 0 ELSE 1 END AS starts
    FROM ranked
    WINDOW w AS (PARTITION BY station ORDER BY t)
),
numbered AS (SELECT *, sum(starts) OVER (PARTITION BY station ORDER BY t) AS spell FROM marked),
spells AS (
    SELECT station[2:] AS airport_iata, min(t) AS started, any_value(severity) AS severity,
        least(max(t) + INTERVAL 3 HOUR, coalesce(arg_max(coalesce(next_t, TIMESTAMP '9999-01-01'), t), TIMESTAMP '9999-01-01')) AS ended
    FROM numbered
    GROUP BY station, spell
),
hits AS (
    SELECT s.*, f.arr_iata, f.flight_status, f.arr_delay_minutes AS delay
    FROM spells s
    LEFT JOIN stage_flights f
        ON f.arr_iata = s.airport_iata AND f.arr_scheduled_utc >= s.started AND f.arr_scheduled_utc < s.ended
),
good AS (SELECT airport_iata, avg(delay) AS mean FROM hits WHERE severity = 1 GROUP BY 1)
SELECT h.airport_iata, started, ended, (['VFR', 'MVFR', 'IFR', 'LIFR'])[severity] AS flight_category,
    count(arr_iata) AS arrivals,
    count(*) FILTER (WHERE flight_status = 'cancelled') AS cancelled,
    count(*) FILTER (WHERE delay > 0) AS delayed,
    avg(delay) AS avg_delay_minutes,
    any_value(g.mean) AS vfr_avg_delay_minutes
FROM hits h
LEFT JOIN good g ON g.airport_iata = h.airport_iata
GROUP BY h.airport_iata, started, ended, severity
