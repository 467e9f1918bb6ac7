WITH
-- include: mart_airport_congestion
_end AS (SELECT 1)
SELECT * FROM mart_airport_congestion
