WITH rows AS (
    SELECT *, max(_fetched_at) OVER (PARTITION BY flight_iata, dep_time_utc) AS newest
    FROM flight_snapshots
    WHERE flight_iata IS NOT NULL
),
tied AS (SELECT * EXCLUDE (newest) FROM rows WHERE _fetched_at = newest)
SELECT flight_iata, dep_time_utc, _fetched_at AS fetched_at, CAST(count(*) AS BIGINT) AS tied_rows,
    CAST(count(DISTINCT tied) AS BIGINT) AS versions
FROM tied
GROUP BY flight_iata, dep_time_utc, _fetched_at
HAVING count(DISTINCT tied) > 1
