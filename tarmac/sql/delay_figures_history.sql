WITH versions AS (SELECT DISTINCT date AS version FROM flight_snapshots WHERE date IS NOT NULL),
known AS (
    SELECT v.version, f.flight_iata, f.dep_time_utc, f._fetched_at, f.arr_iata, f.status, f.dep_time_ts, f.arr_delayed
    FROM versions v JOIN flight_snapshots f ON f.date <= v.version
    WHERE f.flight_iata IS NOT NULL
    QUALIFY f._fetched_at IS NOT DISTINCT FROM max(f._fetched_at) OVER (PARTITION BY v.version, f.flight_iata, f.dep_time_utc)
),
flights AS (
    SELECT version, min(arr_iata) AS arr_iata, min(status) AS status,
        CAST(epoch_ms(max(dep_time_ts) * 1000) AS DATE) AS flight_date,
        CAST(round_even(max(arr_delayed), 0) AS BIGINT) AS delay
    FROM known GROUP BY version, flight_iata, dep_time_utc
),
figures AS (
    SELECT version, arr_iata, flight_date, count(*) AS flights, count(*) FILTER (WHERE status = 'cancelled') AS cancelled,
        count(*) FILTER (WHERE delay > 0) AS delayed, CAST(sum(delay) AS BIGINT) AS delay_minutes
    FROM flights GROUP BY ALL
),
following AS (SELECT version AS earlier, lead(version) OVER (ORDER BY version) AS version FROM versions),
earlier AS (SELECT f.* REPLACE (n.version AS version) FROM figures f JOIN following n ON f.version = n.earlier WHERE n.version IS NOT NULL)
SELECT coalesce(n.version, e.version) AS version,
    CASE WHEN n.version IS NULL THEN e.arr_iata ELSE n.arr_iata END AS arr_iata,
    CASE WHEN n.version IS NULL THEN e.flight_date ELSE n.flight_date END AS flight_date,
    CASE WHEN e.version IS NULL THEN 'added' WHEN n.version IS NULL THEN 'removed' ELSE 'changed' END AS change,
    n.flights, n.cancelled, n.delayed, n.delay_minutes
FROM figures n FULL JOIN earlier e
    ON n.version = e.version AND n.arr_iata IS NOT DISTINCT FROM e.arr_iata AND n.flight_date IS NOT DISTINCT FROM e.flight_date
WHERE n.version IS NULL OR e.version IS NULL
    OR (n.flights, n.cancelled, n.delayed, coalesce(n.delay_minutes, -99999999))
        <> (e.flights, e.cancelled, e.delayed, coalesce(e.delay_minutes, -99999999))
