-- Latest delivery per passenger; file rows count as delivered before every batch.
WITH rows AS (
  SELECT PassengerId, Survived, Pclass, Name, Sex, Age, SibSp, Parch, Ticket, Fare, Cabin, Embarked,
         CAST(NULL AS BIGINT) AS batch_id, CAST(NULL AS TIMESTAMPTZ) AS loaded_at, 0 AS is_batch
  FROM passenger_train
  UNION ALL
  SELECT PassengerId, NULL, Pclass, Name, Sex, Age, SibSp, Parch, Ticket, Fare, Cabin, Embarked, NULL, NULL, 0
  FROM passenger_test
  UNION ALL
  SELECT PassengerId, Survived, Pclass, Name, Sex, Age, SibSp, Parch, Ticket, Fare, Cabin, Embarked, batch_id, loaded_at, 1
  FROM passenger_batches
), ranked AS (
  SELECT *, row_number() OVER (PARTITION BY PassengerId ORDER BY is_batch DESC, loaded_at DESC NULLS LAST) AS rn,
         sum(is_batch) OVER (PARTITION BY PassengerId) AS deliveries
  FROM rows
)
SELECT PassengerId, Survived, Pclass, Name, Sex, Age, SibSp, Parch, Ticket, Fare, Cabin, Embarked,
       batch_id AS last_batch_id, loaded_at AS last_loaded_at, CAST(deliveries AS BIGINT) AS deliveries
FROM ranked WHERE rn = 1
