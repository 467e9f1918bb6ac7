SELECT icaoId, obsTime, CAST(temp AS DOUBLE) AS temp, CAST(dewp AS DOUBLE) AS dewp, wdir,
    CAST(wspd AS DOUBLE) AS wspd, visib, wxString, fltCat, clouds, CAST(NULL AS VARCHAR) AS metarType,
    rawOb, _fetched_at, _source, date
FROM weather_reports
UNION ALL
SELECT icaoId, obsTime, CAST(temp AS DOUBLE), CAST(dewp AS DOUBLE), CAST(wdir AS VARCHAR),
    CAST(wspd AS DOUBLE), CAST(visib AS VARCHAR), wxString, fltCat,
    CAST(NULL AS STRUCT(cover VARCHAR, base INTEGER)[]), metarType, rawOb, _fetched_at, _source, date
FROM weather_backfill
