-- NULL, NaN and blank counts per column of the three raw passenger tables.
SELECT 'passenger_train' AS table_name, 'PassengerId' AS column_name, CAST(count(*) AS BIGINT) AS row_count,
       CAST(count(*) FILTER (WHERE PassengerId IS NULL) AS BIGINT) AS nulls,
       CAST(0 AS BIGINT) AS nans, CAST(0 AS BIGINT) AS blanks
FROM passenger_train
UNION ALL
SELECT 'passenger_train' AS table_name, 'Survived' AS column_name, CAST(count(*) AS BIGINT) AS row_count,
       CAST(count(*) FILTER (WHERE Survived IS NULL) AS BIGINT) AS nulls,
       CAST(0 AS BIGINT) AS nans, CAST(0 AS BIGINT) AS blanks
FROM passenger_train
UNION ALL
SELECT 'passenger_train' AS table_name, 'Pclass' AS column_name, CAST(count(*) AS BIGINT) AS row_count,
       CAST(count(*) FILTER (WHERE Pclass IS NULL) AS BIGINT) AS nulls,
       CAST(0 AS BIGINT) AS nans, CAST(0 AS BIGINT) AS blanks
FROM passenger_train
UNION ALL
SELECT 'passenger_train' AS table_name, 'Name' AS column_name, CAST(count(*) AS BIGINT) AS row_count,
       CAST(count(*) FILTER (WHERE Name IS NULL) AS BIGINT) AS nulls,
       CAST(0 AS BIGINT) AS nans, CAST(count(*) FILTER (WHERE regexp_full_match(Name, '[ \t\n\r\f\v]*')) AS BIGINT) AS blanks
FROM passenger_train
UNION ALL
SELECT 'passenger_train' AS table_name, 'Sex' AS column_name, CAST(count(*) AS BIGINT) AS row_count,
       CAST(count(*) FILTER (WHERE Sex IS NULL) AS BIGINT) AS nulls,
       CAST(0 AS BIGINT) AS nans, CAST(count(*) FILTER (WHERE regexp_full_match(Sex, '[ \t\n\r\f\v]*')) AS BIGINT) AS blanks
FROM passenger_train
UNION ALL
SELECT 'passenger_train' AS table_name, 'Age' AS column_name, CAST(count(*) AS BIGINT) AS row_count,
       CAST(count(*) FILTER (WHERE Age IS NULL) AS BIGINT) AS nulls,
       CAST(count(*) FILTER (WHERE isnan(Age)) AS BIGINT) AS nans, CAST(0 AS BIGINT) AS blanks
FROM passenger_train
UNION ALL
SELECT 'passenger_train' AS table_name, 'SibSp' AS column_name, CAST(count(*) AS BIGINT) AS row_count,
       CAST(count(*) FILTER (WHERE SibSp IS NULL) AS BIGINT) AS nulls,
       CAST(0 AS BIGINT) AS nans, CAST(0 AS BIGINT) AS blanks
FROM passenger_train
UNION ALL
SELECT 'passenger_train' AS table_name, 'Parch' AS column_name, CAST(count(*) AS BIGINT) AS row_count,
       CAST(count(*) FILTER (WHERE Parch IS NULL) AS BIGINT) AS nulls,
       CAST(0 AS BIGINT) AS nans, CAST(0 AS BIGINT) AS blanks
FROM passenger_train
UNION ALL
SELECT 'passenger_train' AS table_name, 'Ticket' AS column_name, CAST(count(*) AS BIGINT) AS row_count,
       CAST(count(*) FILTER (WHERE Ticket IS NULL) AS BIGINT) AS nulls,
       CAST(0 AS BIGINT) AS nans, CAST(count(*) FILTER (WHERE regexp_full_match(Ticket, '[ \t\n\r\f\v]*')) AS BIGINT) AS blanks
FROM passenger_train
UNION ALL
SELECT 'passenger_train' AS table_name, 'Fare' AS column_name, CAST(count(*) AS BIGINT) AS row_count,
       CAST(count(*) FILTER (WHERE Fare IS NULL) AS BIGINT) AS nulls,
       CAST(count(*) FILTER (WHERE isnan(Fare)) AS BIGINT) AS nans, CAST(0 AS BIGINT) AS blanks
FROM passenger_train
UNION ALL
SELECT 'passenger_train' AS table_name, 'Cabin' AS column_name, CAST(count(*) AS BIGINT) AS row_count,
       CAST(count(*) FILTER (WHERE Cabin IS NULL) AS BIGINT) AS nulls,
       CAST(0 AS BIGINT) AS nans, CAST(count(*) FILTER (WHERE regexp_full_match(Cabin, '[ \t\n\r\f\v]*')) AS BIGINT) AS blanks
FROM passenger_train
UNION ALL
SELECT 'passenger_train' AS table_name, 'Embarked' AS column_name, CAST(count(*) AS BIGINT) AS row_count,
       CAST(count(*) FILTER (WHERE Embarked IS NULL) AS BIGINT) AS nulls,
       CAST(0 AS BIGINT) AS nans, CAST(count(*) FILTER (WHERE regexp_full_match(Embarked, '[ \t\n\r\f\v]*')) AS BIGINT) AS blanks
FROM passenger_train
UNION ALL
SELECT 'passenger_test' AS table_name, 'PassengerId' AS column_name, CAST(count(*) AS BIGINT) AS row_count,
       CAST(count(*) FILTER (WHERE PassengerId IS NULL) AS BIGINT) AS nulls,
       CAST(0 AS BIGINT) AS nans, CAST(0 AS BIGINT) AS blanks
FROM passenger_test
UNION ALL
SELECT 'passenger_test' AS table_name, 'Pclass' AS column_name, CAST(count(*) AS BIGINT) AS row_count,
       CAST(count(*) FILTER (WHERE Pclass IS NULL) AS BIGINT) AS nulls,
       CAST(0 AS BIGINT) AS nans, CAST(0 AS BIGINT) AS blanks
FROM passenger_test
UNION ALL
SELECT 'passenger_test' AS table_name, 'Name' AS column_name, CAST(count(*) AS BIGINT) AS row_count,
       CAST(count(*) FILTER (WHERE Name IS NULL) AS BIGINT) AS nulls,
       CAST(0 AS BIGINT) AS nans, CAST(count(*) FILTER (WHERE regexp_full_match(Name, '[ \t\n\r\f\v]*')) AS BIGINT) AS blanks
FROM passenger_test
UNION ALL
SELECT 'passenger_test' AS table_name, 'Sex' AS column_name, CAST(count(*) AS BIGINT) AS row_count,
       CAST(count(*) FILTER (WHERE Sex IS NULL) AS BIGINT) AS nulls,
       CAST(0 AS BIGINT) AS nans, CAST(count(*) FILTER (WHERE regexp_full_match(Sex, '[ \t\n\r\f\v]*')) AS BIGINT) AS blanks
FROM passenger_test
UNION ALL
SELECT 'passenger_test' AS table_name, 'Age' AS column_name, CAST(count(*) AS BIGINT) AS row_count,
       CAST(count(*) FILTER (WHERE Age IS NULL) AS BIGINT) AS nulls,
       CAST(count(*) FILTER (WHERE isnan(Age)) AS BIGINT) AS nans, CAST(0 AS BIGINT) AS blanks
FROM passenger_test
UNION ALL
SELECT 'passenger_test' AS table_name, 'SibSp' AS column_name, CAST(count(*) AS BIGINT) AS row_count,
       CAST(count(*) FILTER (WHERE SibSp IS NULL) AS BIGINT) AS nulls,
       CAST(0 AS BIGINT) AS nans, CAST(0 AS BIGINT) AS blanks
FROM passenger_test
UNION ALL
SELECT 'passenger_test' AS table_name, 'Parch' AS column_name, CAST(count(*) AS BIGINT) AS row_count,
       CAST(count(*) FILTER (WHERE Parch IS NULL) AS BIGINT) AS nulls,
       CAST(0 AS BIGINT) AS nans, CAST(0 AS BIGINT) AS blanks
FROM passenger_test
UNION ALL
SELECT 'passenger_test' AS table_name, 'Ticket' AS column_name, CAST(count(*) AS BIGINT) AS row_count,
       CAST(count(*) FILTER (WHERE Ticket IS NULL) AS BIGINT) AS nulls,
       CAST(0 AS BIGINT) AS nans, CAST(count(*) FILTER (WHERE regexp_full_match(Ticket, '[ \t\n\r\f\v]*')) AS BIGINT) AS blanks
FROM passenger_test
UNION ALL
SELECT 'passenger_test' AS table_name, 'Fare' AS column_name, CAST(count(*) AS BIGINT) AS row_count,
       CAST(count(*) FILTER (WHERE Fare IS NULL) AS BIGINT) AS nulls,
       CAST(count(*) FILTER (WHERE isnan(Fare)) AS BIGINT) AS nans, CAST(0 AS BIGINT) AS blanks
FROM passenger_test
UNION ALL
SELECT 'passenger_test' AS table_name, 'Cabin' AS column_name, CAST(count(*) AS BIGINT) AS row_count,
       CAST(count(*) FILTER (WHERE Cabin IS NULL) AS BIGINT) AS nulls,
       CAST(0 AS BIGINT) AS nans, CAST(count(*) FILTER (WHERE regexp_full_match(Cabin, '[ \t\n\r\f\v]*')) AS BIGINT) AS blanks
FROM passenger_test
UNION ALL
SELECT 'passenger_test' AS table_name, 'Embarked' AS column_name, CAST(count(*) AS BIGINT) AS row_count,
       CAST(count(*) FILTER (WHERE Embarked IS NULL) AS BIGINT) AS nulls,
       CAST(0 AS BIGINT) AS nans, CAST(count(*) FILTER (WHERE regexp_full_match(Embarked, '[ \t\n\r\f\v]*')) AS BIGINT) AS blanks
FROM passenger_test
UNION ALL
SELECT 'passenger_batches' AS table_name, 'batch_id' AS column_name, CAST(count(*) AS BIGINT) AS row_count,
       CAST(count(*) FILTER (WHERE batch_id IS NULL) AS BIGINT) AS nulls,
       CAST(0 AS BIGINT) AS nans, CAST(0 AS BIGINT) AS blanks
FROM passenger_batches
UNION ALL
SELECT 'passenger_batches' AS table_name, 'loaded_at' AS column_name, CAST(count(*) AS BIGINT) AS row_count,
       CAST(count(*) FILTER (WHERE loaded_at IS NULL) AS BIGINT) AS nulls,
       CAST(0 AS BIGINT) AS nans, CAST(0 AS BIGINT) AS blanks
FROM passenger_batches
UNION ALL
SELECT 'passenger_batches' AS table_name, 'PassengerId' AS column_name, CAST(count(*) AS BIGINT) AS row_count,
       CAST(count(*) FILTER (WHERE PassengerId IS NULL) AS BIGINT) AS nulls,
       CAST(0 AS BIGINT) AS nans, CAST(0 AS BIGINT) AS blanks
FROM passenger_batches
UNION ALL
SELECT 'passenger_batches' AS table_name, 'Survived' AS column_name, CAST(count(*) AS BIGINT) AS row_count,
       CAST(count(*) FILTER (WHERE Survived IS NULL) AS BIGINT) AS nulls,
       CAST(0 AS BIGINT) AS nans, CAST(0 AS BIGINT) AS blanks
FROM passenger_batches
UNION ALL
SELECT 'passenger_batches' AS table_name, 'Pclass' AS column_name, CAST(count(*) AS BIGINT) AS row_count,
       CAST(count(*) FILTER (WHERE Pclass IS NULL) AS BIGINT) AS nulls,
       CAST(0 AS BIGINT) AS nans, CAST(0 AS BIGINT) AS blanks
FROM passenger_batches
UNION ALL
SELECT 'passenger_batches' AS table_name, 'Name' AS column_name, CAST(count(*) AS BIGINT) AS row_count,
       CAST(count(*) FILTER (WHERE Name IS NULL) AS BIGINT) AS nulls,
       CAST(0 AS BIGINT) AS nans, CAST(count(*) FILTER (WHERE regexp_full_match(Name, '[ \t\n\r\f\v]*')) AS BIGINT) AS blanks
FROM passenger_batches
UNION ALL
SELECT 'passenger_batches' AS table_name, 'Sex' AS column_name, CAST(count(*) AS BIGINT) AS row_count,
       CAST(count(*) FILTER (WHERE Sex IS NULL) AS BIGINT) AS nulls,
       CAST(0 AS BIGINT) AS nans, CAST(count(*) FILTER (WHERE regexp_full_match(Sex, '[ \t\n\r\f\v]*')) AS BIGINT) AS blanks
FROM passenger_batches
UNION ALL
SELECT 'passenger_batches' AS table_name, 'Age' AS column_name, CAST(count(*) AS BIGINT) AS row_count,
       CAST(count(*) FILTER (WHERE Age IS NULL) AS BIGINT) AS nulls,
       CAST(count(*) FILTER (WHERE isnan(Age)) AS BIGINT) AS nans, CAST(0 AS BIGINT) AS blanks
FROM passenger_batches
UNION ALL
SELECT 'passenger_batches' AS table_name, 'SibSp' AS column_name, CAST(count(*) AS BIGINT) AS row_count,
       CAST(count(*) FILTER (WHERE SibSp IS NULL) AS BIGINT) AS nulls,
       CAST(0 AS BIGINT) AS nans, CAST(0 AS BIGINT) AS blanks
FROM passenger_batches
UNION ALL
SELECT 'passenger_batches' AS table_name, 'Parch' AS column_name, CAST(count(*) AS BIGINT) AS row_count,
       CAST(count(*) FILTER (WHERE Parch IS NULL) AS BIGINT) AS nulls,
       CAST(0 AS BIGINT) AS nans, CAST(0 AS BIGINT) AS blanks
FROM passenger_batches
UNION ALL
SELECT 'passenger_batches' AS table_name, 'Ticket' AS column_name, CAST(count(*) AS BIGINT) AS row_count,
       CAST(count(*) FILTER (WHERE Ticket IS NULL) AS BIGINT) AS nulls,
       CAST(0 AS BIGINT) AS nans, CAST(count(*) FILTER (WHERE regexp_full_match(Ticket, '[ \t\n\r\f\v]*')) AS BIGINT) AS blanks
FROM passenger_batches
UNION ALL
SELECT 'passenger_batches' AS table_name, 'Fare' AS column_name, CAST(count(*) AS BIGINT) AS row_count,
       CAST(count(*) FILTER (WHERE Fare IS NULL) AS BIGINT) AS nulls,
       CAST(count(*) FILTER (WHERE isnan(Fare)) AS BIGINT) AS nans, CAST(0 AS BIGINT) AS blanks
FROM passenger_batches
UNION ALL
SELECT 'passenger_batches' AS table_name, 'Cabin' AS column_name, CAST(count(*) AS BIGINT) AS row_count,
       CAST(count(*) FILTER (WHERE Cabin IS NULL) AS BIGINT) AS nulls,
       CAST(0 AS BIGINT) AS nans, CAST(count(*) FILTER (WHERE regexp_full_match(Cabin, '[ \t\n\r\f\v]*')) AS BIGINT) AS blanks
FROM passenger_batches
UNION ALL
SELECT 'passenger_batches' AS table_name, 'Embarked' AS column_name, CAST(count(*) AS BIGINT) AS row_count,
       CAST(count(*) FILTER (WHERE Embarked IS NULL) AS BIGINT) AS nulls,
       CAST(0 AS BIGINT) AS nans, CAST(count(*) FILTER (WHERE regexp_full_match(Embarked, '[ \t\n\r\f\v]*')) AS BIGINT) AS blanks
FROM passenger_batches
UNION ALL
SELECT 'passenger_batches' AS table_name, 'recorded_at' AS column_name, CAST(count(*) AS BIGINT) AS row_count,
       CAST(count(*) FILTER (WHERE recorded_at IS NULL) AS BIGINT) AS nulls,
       CAST(0 AS BIGINT) AS nans, CAST(0 AS BIGINT) AS blanks
FROM passenger_batches
