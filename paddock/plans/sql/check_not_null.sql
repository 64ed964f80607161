SELECT resultId, raceId, driverId FROM results WHERE constructorId IS NULL
