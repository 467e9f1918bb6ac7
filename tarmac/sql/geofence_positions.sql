WITH
-- include: stage_positions
boxes(airport_iata, airport_name, lat_min, lat_max, lon_min, lon_max) AS (
    VALUES
        ('EWR', 'Newark Liberty International', 40.3, 41.2, -74.6, -73.7),
        ('ORD', 'Chicago O''Hare International', 41.6, 42.3, -88.2, -87.5),
        ('SFO', 'San Francisco International', 37.3, 37.9, -122.6, -122.0),
        ('JFK', 'John F Kennedy International', 40.4, 41.0, -74.1, -73.6),
        ('LAX', 'Los Angeles International', 33.6, 34.3, -118.7, -118.1),
        ('ATL', 'Hartsfield-Jackson Atlanta', 33.4, 34.1, -84.8, -84.2),
        ('DFW', 'Dallas Fort Worth International', 32.6, 33.3, -97.4, -96.8)
)
SELECT b.airport_iata, p.icao24, p.position_timestamp, p.latitude, p.longitude, p.on_ground,
    p.baro_altitude, p.vertical_rate, p.fetched_at
FROM stage_positions p
JOIN boxes b
    ON p.latitude BETWEEN CAST(b.lat_min AS DOUBLE) AND CAST(b.lat_max AS DOUBLE)
    AND p.longitude BETWEEN CAST(b.lon_min AS DOUBLE) AND CAST(b.lon_max AS DOUBLE)
