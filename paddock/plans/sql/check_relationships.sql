SELECT resultId, raceId, driverId FROM results r
WHERE driverId IS NOT NULL AND NOT EXISTS (SELECT 1 FROM drivers d WHERE d.driverId = r.driverId)
