-- Five numbers, then the Sex, Embarked and Title indicator blocks, per processed row.
WITH stacked AS (
  SELECT 'train' AS source, PassengerId, Pclass, Sex, Age, SibSp, Parch, Fare,
         coalesce(Embarked, 'S') AS Embarked, nullif(regexp_extract(Name, ' ([A-Za-z]+)\.', 1), '') AS Title
  FROM passenger_train
  UNION ALL
  SELECT 'test', PassengerId, Pclass, Sex, Age, SibSp, Parch, Fare, coalesce(Embarked, 'S'),
         nullif(regexp_extract(Name, ' ([A-Za-z]+)\.', 1), '') FROM passenger_test
), means AS (
  SELECT avg(Age) FILTER (WHERE NOT isnan(Age)) AS age_mean, avg(Fare) FILTER (WHERE NOT isnan(Fare)) AS fare_mean
  FROM stacked
), prepared AS (
  SELECT source, PassengerId, Sex, Embarked, Title,
         [CASE WHEN Age IS NULL OR isnan(Age) THEN age_mean ELSE Age END,
          CASE WHEN Fare IS NULL OR isnan(Fare) THEN fare_mean ELSE Fare END,
          CAST(Pclass AS DOUBLE), CAST(SibSp + Parch + 1 AS DOUBLE),
          CASE WHEN SibSp + Parch + 1 = 1 THEN 1.0 ELSE 0.0 END] AS numbers
  FROM stacked CROSS JOIN means
), long AS (
  SELECT source, PassengerId, 'Sex' AS column_name, Sex AS category FROM prepared
  UNION ALL SELECT source, PassengerId, 'Embarked', Embarked FROM prepared
  UNION ALL SELECT source, PassengerId, 'Title', Title FROM prepared
), counts AS (
  SELECT column_name, category, count(*) AS n FROM long
  WHERE source = 'train' AND category IS NOT NULL GROUP BY column_name, category
), vocab AS (
  SELECT column_name, category,
         row_number() OVER (PARTITION BY column_name ORDER BY n DESC, category COLLATE "C") - 1 AS idx,
         count(*) OVER (PARTITION BY column_name) AS width
  FROM counts
), widths AS (SELECT DISTINCT column_name, width FROM vocab),
onehot AS (
  SELECT l.source, l.PassengerId, l.column_name,
         list_transform(range(w.width), lambda i: CASE WHEN i = coalesce(v.idx, w.width) THEN 1.0 ELSE 0.0 END) AS vec
  FROM long l JOIN widths w USING (column_name)
  LEFT JOIN vocab v ON v.column_name = l.column_name AND v.category = l.category
)
SELECT p.source, p.PassengerId,
       list_concat(list_concat(list_concat(p.numbers, s.vec), e.vec), t.vec) AS features
FROM prepared p
JOIN onehot s ON s.source = p.source AND s.PassengerId = p.PassengerId AND s.column_name = 'Sex'
JOIN onehot e ON e.source = p.source AND e.PassengerId = p.PassengerId AND e.column_name = 'Embarked'
JOIN onehot t ON t.source = p.source AND t.PassengerId = p.PassengerId AND t.column_name = 'Title'
