-- Age and Fare means over both raw files, NULL and NaN skipped.
SELECT avg(Age) FILTER (WHERE NOT isnan(Age)) AS age_mean,
       CAST(count(Age) FILTER (WHERE NOT isnan(Age)) AS BIGINT) AS age_n,
       avg(Fare) FILTER (WHERE NOT isnan(Fare)) AS fare_mean,
       CAST(count(Fare) FILTER (WHERE NOT isnan(Fare)) AS BIGINT) AS fare_n
FROM (SELECT Age, Fare FROM passenger_train UNION ALL SELECT Age, Fare FROM passenger_test)
