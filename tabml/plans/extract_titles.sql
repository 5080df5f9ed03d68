-- Training title rule: letters between a space and a dot, '' without a match.
SELECT 'train' AS source, PassengerId, regexp_extract(Name, ' ([A-Za-z]+)\.', 1) AS Title FROM passenger_train
UNION ALL
SELECT 'test', PassengerId, regexp_extract(Name, ' ([A-Za-z]+)\.', 1) FROM passenger_test
