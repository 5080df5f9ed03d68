-- Family size and travelling-alone flag per arrived batch row.
SELECT batch_id, PassengerId, CAST(SibSp + Parch + 1 AS INTEGER) AS FamilySize,
       CASE WHEN SibSp + Parch + 1 = 1 THEN 1 ELSE 0 END AS IsAlone
FROM passenger_batches
