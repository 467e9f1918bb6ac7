SELECT flight_iata, dep_iata, arr_iata, dep_time_utc, status, arr_delayed, _fetched_at, date
FROM flight_snapshots
WHERE dep_iata IN ('EWR', 'ORD', 'SFO', 'JFK', 'LAX', 'ATL', 'DFW') OR arr_iata IN ('EWR', 'ORD', 'SFO', 'JFK', 'LAX', 'ATL', 'DFW')
