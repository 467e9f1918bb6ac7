WITH
-- include: stage_flights
-- include: match_tracks_to_flights
legs AS (
    SELECT DISTINCT icao24, flight_iata, dep_scheduled_utc FROM match_tracks_to_flights
    WHERE dep_scheduled_utc IS NOT NULL AND icao24 <> '000000'
),
slots AS (
    SELECT l.icao24, f.*
    FROM legs l JOIN stage_flights f ON f.flight_iata = l.flight_iata AND f.dep_scheduled_utc = l.dep_scheduled_utc
    QUALIFY row_number() OVER (PARTITION BY l.icao24, f.dep_scheduled_utc ORDER BY f.flight_iata NULLS FIRST,
        f.dep_iata NULLS FIRST, f.arr_iata NULLS FIRST, f.arr_scheduled_utc NULLS FIRST,
        f.arr_delay_minutes NULLS FIRST, f.dep_delay_minutes NULLS FIRST) = 1
),
prev AS (
    SELECT *,
        lag(flight_iata) OVER w AS inbound_flight_iata, lag(dep_scheduled_utc) OVER w AS inbound_dep_utc,
        lag(arr_iata) OVER w AS inbound_arr_iata,
        lag(arr_delay_minutes) OVER w AS inbound_arr_delay_minutes, lag(arr_scheduled_utc) OVER w AS inbound_arr
    FROM slots WINDOW w AS (PARTITION BY icao24 ORDER BY dep_scheduled_utc)
)
SELECT icao24, inbound_flight_iata, inbound_dep_utc, inbound_arr_delay_minutes, flight_iata, dep_scheduled_utc,
    dep_delay_minutes, date_diff('second', inbound_arr, dep_scheduled_utc) / 60.0 AS turnaround_minutes
FROM prev
WHERE inbound_arr_iata = dep_iata AND date_diff('second', inbound_arr, dep_scheduled_utc) BETWEEN 0 AND 86400
