WITH
-- include: stage_flights
_end AS (SELECT 1)
SELECT * FROM stage_flights
