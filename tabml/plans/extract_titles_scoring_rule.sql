-- Scoring-client title rule with its 'Mr' default, compared with the training rule.
SELECT PassengerId, Title,
       coalesce(Title <> regexp_extract(Name, ' ([A-Za-z]+)\.', 1), true) AS differs
FROM (
  SELECT PassengerId, Name,
         CASE WHEN regexp_matches(Name, ',\s*([^.]*)\.') THEN regexp_extract(Name, ',\s*([^.]*)\.', 1)
              ELSE 'Mr' END AS Title
  FROM passenger_test
)
