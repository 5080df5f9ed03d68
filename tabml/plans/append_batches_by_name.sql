-- Processed training rows plus prepared batch rows, columns matched by name.
WITH means AS (
  SELECT avg(Age) FILTER (WHERE NOT isnan(Age)) AS age_mean,
         avg(Fare) FILTER (WHERE NOT isnan(Fare)) AS fare_mean
  FROM (SELECT Age, Fare FROM passenger_train UNION ALL SELECT Age, Fare FROM passenger_test)
), rows AS (
  SELECT CAST(NULL AS BIGINT) AS batch_id, PassengerId, Survived, Pclass, Name, Sex, Age, SibSp, Parch, Fare, Embarked
  FROM passenger_train
  UNION ALL
  SELECT batch_id, PassengerId, Survived, Pclass, Name, Sex, Age, SibSp, Parch, Fare, Embarked
  FROM passenger_batches
)
SELECT batch_id, PassengerId, Survived, Pclass, Sex,
       CASE WHEN Age IS NULL OR isnan(Age) THEN age_mean ELSE Age END AS Age,
       SibSp, Parch,
       CASE WHEN Fare IS NULL OR isnan(Fare) THEN fare_mean ELSE Fare END AS Fare,
       coalesce(Embarked, 'S') AS Embarked,
       CAST(SibSp + Parch + 1 AS INTEGER) AS FamilySize,
       CASE WHEN SibSp + Parch + 1 = 1 THEN 1 ELSE 0 END AS IsAlone,
       nullif(regexp_extract(Name, ' ([A-Za-z]+)\.', 1), '') AS Title
FROM rows CROSS JOIN means
