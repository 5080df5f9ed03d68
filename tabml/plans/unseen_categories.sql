-- Unlabelled-file category values missing from the training vocabulary, NULL included.
WITH prep AS (
  SELECT 'train' AS source, Sex, coalesce(Embarked, 'S') AS Embarked,
         nullif(regexp_extract(Name, ' ([A-Za-z]+)\.', 1), '') AS Title FROM passenger_train
  UNION ALL
  SELECT 'test', Sex, coalesce(Embarked, 'S'), nullif(regexp_extract(Name, ' ([A-Za-z]+)\.', 1), '')
  FROM passenger_test
), long AS (
  SELECT source, 'Sex' AS column_name, Sex AS category FROM prep
  UNION ALL SELECT source, 'Embarked', Embarked FROM prep
  UNION ALL SELECT source, 'Title', Title FROM prep
), vocab AS (SELECT DISTINCT column_name, category FROM long WHERE source = 'train' AND category IS NOT NULL)
SELECT l.column_name, l.category, CAST(count(*) AS BIGINT) AS test_rows
FROM long l LEFT JOIN vocab v ON l.column_name = v.column_name AND l.category = v.category
WHERE l.source = 'test' AND v.category IS NULL
GROUP BY l.column_name, l.category
