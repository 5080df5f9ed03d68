-- Cabin with NULL replaced by 'Unknown'.
SELECT 'train' AS source, PassengerId, coalesce(Cabin, 'Unknown') AS Cabin FROM passenger_train
UNION ALL
SELECT 'test', PassengerId, coalesce(Cabin, 'Unknown') FROM passenger_test
