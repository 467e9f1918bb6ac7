WITH stamps AS (
    SELECT flight_iata, dep_time_utc, _fetched_at, min(status) AS status,
        CAST(_fetched_at AS TIMESTAMP) AS changed_at
    FROM flight_snapshots
    WHERE flight_iata IS NOT NULL
    GROUP BY flight_iata, dep_time_utc, _fetched_at
),
with_prev AS (
    SELECT *,
        lag(status) OVER (PARTITION BY flight_iata, dep_time_utc ORDER BY changed_at) AS prev_status,
        row_number() OVER (PARTITION BY flight_iata, dep_time_utc ORDER BY changed_at) AS pos
    FROM stamps
),
changes AS (
    SELECT * FROM with_prev WHERE pos = 1 OR status IS DISTINCT FROM prev_status
)
SELECT flight_iata, dep_time_utc,
    CAST(row_number() OVER (PARTITION BY flight_iata, dep_time_utc ORDER BY changed_at) AS INTEGER) AS seq,
    status, changed_at
FROM changes
