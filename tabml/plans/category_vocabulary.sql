-- Categories of the processed training rows numbered by falling count, ties by text.
WITH train AS (
  SELECT Sex, coalesce(Embarked, 'S') AS Embarked,
         nullif(regexp_extract(Name, ' ([A-Za-z]+)\.', 1), '') AS Title
  FROM passenger_train
), long AS (
  SELECT 'Sex' AS column_name, Sex AS category FROM train
  UNION ALL SELECT 'Embarked', Embarked FROM train
  UNION ALL SELECT 'Title', Title FROM train
), counts AS (
  SELECT column_name, category, count(*) AS train_rows FROM long WHERE category IS NOT NULL
  GROUP BY column_name, category
)
SELECT column_name, category, CAST(train_rows AS BIGINT) AS train_rows,
       CAST(row_number() OVER (PARTITION BY column_name ORDER BY train_rows DESC, category COLLATE "C" ASC) - 1 AS INTEGER)
         AS category_index,
       CAST(count(*) OVER (PARTITION BY column_name) AS INTEGER) AS width
FROM counts
