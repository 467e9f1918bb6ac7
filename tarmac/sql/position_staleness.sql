WITH
-- include: geofence_positions
aged AS (SELECT *, date_diff('microsecond', position_timestamp, fetched_at) AS age FROM geofence_positions)
SELECT airport_iata, CAST(fetched_at AS DATE) AS snapshot_date, CAST(count(*) AS BIGINT) AS rows,
    CAST(count(*) FILTER (WHERE position_timestamp IS NULL) AS BIGINT) AS no_time,
    CAST(count(*) FILTER (WHERE age > 60000000) AS BIGINT) AS stale,
    CASE WHEN count(*) - count(*) FILTER (WHERE position_timestamp IS NULL) > 0 THEN
        count(*) FILTER (WHERE age > 60000000) * 100.0
        / (count(*) - count(*) FILTER (WHERE position_timestamp IS NULL)) END AS stale_pct,
    CAST(floor(max(age) / 1000000.0) AS BIGINT) AS max_age_seconds
FROM aged
GROUP BY airport_iata, CAST(fetched_at AS DATE)
