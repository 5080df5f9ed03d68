-- The ten unlabelled rows with the smallest key.
SELECT * FROM passenger_test ORDER BY PassengerId LIMIT 10
