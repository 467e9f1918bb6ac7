WITH rows AS (
    SELECT 'flights' AS feed, date, CAST(_fetched_at AS TIMESTAMP) AS f FROM flight_snapshots
    UNION ALL SELECT 'weather', date, CAST(_fetched_at AS TIMESTAMP) FROM weather_reports
    UNION ALL SELECT 'positions', date, CAST(_fetched_at AS TIMESTAMP) FROM position_states
),
t AS (SELECT max(CAST(_fetched_at AS TIMESTAMP)) AS t FROM flight_snapshots),
agg AS (
    SELECT feed, max(f) FILTER (WHERE f <= t) AS latest_fetch, max(date) AS latest_partition,
        CAST(count(*) FILTER (WHERE f <= t AND f > t - INTERVAL 1 HOUR) AS BIGINT) AS rows_last_hour,
        any_value(t) AS t
    FROM rows, t
    GROUP BY feed
)
SELECT feed, latest_fetch, latest_partition, rows_last_hour,
    date_diff('microsecond', latest_fetch, t) / 60000000.0 AS lag_minutes
FROM agg
