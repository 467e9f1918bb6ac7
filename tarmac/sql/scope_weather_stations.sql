SELECT icaoId, obsTime, fltCat, temp, wspd, visib, _fetched_at, date
FROM weather_reports
WHERE icaoId IN ('KEWR', 'KORD', 'KSFO', 'KJFK', 'KLAX', 'KATL', 'KDFW')
