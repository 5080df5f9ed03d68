-- Index and indicator vector of Sex, Embarked and Title per processed row, from the training vocabulary.
WITH stacked AS (
  SELECT 'train' AS source, PassengerId, Sex, coalesce(Embarked, 'S') AS Embarked,
         nullif(regexp_extract(Name, ' ([A-Za-z]+)\.', 1), '') AS Title FROM passenger_train
  UNION ALL
  SELECT 'test', PassengerId, Sex, coalesce(Embarked, 'S'),
         nullif(regexp_extract(Name, ' ([A-Za-z]+)\.', 1), '') FROM passenger_test
), long AS (
  SELECT source, PassengerId, 'Sex' AS column_name, Sex AS category FROM stacked
  UNION ALL SELECT source, PassengerId, 'Embarked', Embarked FROM stacked
  UNION ALL SELECT source, PassengerId, 'Title', Title FROM stacked
), counts AS (
  SELECT column_name, category, count(*) AS n FROM long
  WHERE source = 'train' AND category IS NOT NULL GROUP BY column_name, category
), vocab AS (
  SELECT column_name, category,
         row_number() OVER (PARTITION BY column_name ORDER BY n DESC, category COLLATE "C") - 1 AS idx,
         count(*) OVER (PARTITION BY column_name) AS width
  FROM counts
), widths AS (SELECT DISTINCT column_name, width FROM vocab)
SELECT l.source, l.PassengerId, l.column_name,
       CAST(coalesce(v.idx, w.width) AS INTEGER) AS category_index,
       list_transform(range(w.width), lambda i: CASE WHEN i = coalesce(v.idx, w.width) THEN 1.0 ELSE 0.0 END) AS vector
FROM long l JOIN widths w USING (column_name)
LEFT JOIN vocab v ON v.column_name = l.column_name AND v.category = l.category
