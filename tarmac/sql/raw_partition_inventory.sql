WITH rows AS (
    SELECT 'flights' AS feed, date, _fetched_at FROM flight_snapshots
    UNION ALL SELECT 'weather', date, _fetched_at FROM weather_reports
    UNION ALL SELECT 'positions', date, _fetched_at FROM position_states
),
typed AS (SELECT *, try_cast(substr(_fetched_at, 1, 10) AS DATE) AS fetch_day FROM rows)
SELECT feed, date, CAST(count(*) AS BIGINT) AS rows,
    CAST(count(*) FILTER (WHERE fetch_day < date) AS BIGINT) AS late_rows,
    CAST(count(DISTINCT _fetched_at) FILTER (WHERE fetch_day IS NOT NULL) AS BIGINT) AS batches
FROM typed
GROUP BY feed, date
