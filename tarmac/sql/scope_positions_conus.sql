SELECT * FROM position_states
WHERE latitude BETWEEN 25 AND 50 AND longitude BETWEEN -125 AND -65
