-- Each delivery that changes a passenger's record, valid until the next one that does.
WITH deliveries AS (
  SELECT PassengerId, CAST(NULL AS TIMESTAMPTZ) AS loaded_at,
         {'Survived': Survived, 'Pclass': Pclass, 'Name': Name, 'Sex': Sex, 'Age': Age, 'SibSp': SibSp, 'Parch': Parch,
          'Ticket': Ticket, 'Fare': Fare, 'Cabin': Cabin, 'Embarked': Embarked} AS r
  FROM (FROM passenger_train UNION ALL BY NAME FROM passenger_test)
  UNION ALL
  SELECT PassengerId, loaded_at,
         {'Survived': Survived, 'Pclass': Pclass, 'Name': Name, 'Sex': Sex, 'Age': Age, 'SibSp': SibSp, 'Parch': Parch,
          'Ticket': Ticket, 'Fare': Fare, 'Cabin': Cabin, 'Embarked': Embarked}
  FROM passenger_batches
), moments AS (
  SELECT DISTINCT ON (PassengerId, loaded_at) * FROM deliveries
), compared AS (
  SELECT *, r IS DISTINCT FROM lag(r) OVER (PARTITION BY PassengerId ORDER BY loaded_at NULLS FIRST) AS is_new FROM moments
)
SELECT PassengerId, CAST(row_number() OVER w AS INTEGER) AS version, loaded_at AS valid_from,
       lead(loaded_at) OVER w AS valid_to, unnest(r)
FROM compared WHERE is_new
WINDOW w AS (PARTITION BY PassengerId ORDER BY loaded_at NULLS FIRST)
