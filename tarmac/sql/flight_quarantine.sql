WITH checked AS (
    SELECT flight_iata, dep_time_utc, _fetched_at,
        list_sort(list_filter([
            CASE WHEN flight_iata IS NULL THEN 'no_id' END,
            CASE WHEN dep_time_utc IS NULL THEN 'no_departure_time' END,
            CASE WHEN (dep_time_utc IS NOT NULL AND try_strptime(dep_time_utc, '%Y-%m-%d %H:%M') IS NULL)
                   OR (arr_time_utc IS NOT NULL AND try_strptime(arr_time_utc, '%Y-%m-%d %H:%M') IS NULL)
                 THEN 'bad_time' END,
            CASE WHEN arr_time_ts < dep_time_ts THEN 'arrival_before_departure' END,
            CASE WHEN duration < 0 THEN 'negative_duration' END,
            CASE WHEN status IS NULL THEN 'no_status' END
        ], lambda x: x IS NOT NULL)) AS reasons
    FROM flight_snapshots
)
SELECT * FROM checked WHERE len(reasons) > 0
