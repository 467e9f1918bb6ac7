WITH rows AS (
    SELECT *, max(_fetched_at) OVER (PARTITION BY flight_iata, dep_time_utc) AS newest
    FROM flight_snapshots
    WHERE flight_iata IS NOT NULL AND dep_time_utc IS NOT NULL
),
outcome AS (
    SELECT flight_iata, dep_time_utc, newest, max(arr_delayed) AS final, min(arr_iata) AS arr_iata,
        CAST(min(arr_time_utc) AS TIMESTAMP) AS arrival
    FROM rows
    WHERE _fetched_at = newest
    GROUP BY 1, 2, 3
    HAVING bool_or(status = 'landed') AND max(arr_delayed) IS NOT NULL AND min(arr_time_utc) IS NOT NULL
),
shown AS (
    SELECT o.arr_iata, r.flight_iata, r.dep_time_utc, r._fetched_at, o.final, max(r.delayed) AS delayed,
        CAST(floor(epoch(any_value(o.arrival) - CAST(r._fetched_at AS TIMESTAMP)) / 3600) AS INTEGER) AS lead_hours
    FROM rows r
    JOIN outcome o USING (flight_iata, dep_time_utc)
    WHERE r.delayed IS NOT NULL AND r._fetched_at < o.newest AND CAST(r._fetched_at AS TIMESTAMP) < o.arrival
    GROUP BY 1, 2, 3, 4, 5
)
SELECT arr_iata, lead_hours, count(*) AS shown, count(DISTINCT (flight_iata, dep_time_utc)) AS flights,
    avg(delayed - final) AS mean_error_minutes, avg(abs(delayed - final)) AS mean_absolute_error_minutes
FROM shown
GROUP BY 1, 2
