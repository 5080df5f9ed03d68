-- Every holdout score once per segment column; AUC from average ranks, so ties count half.
WITH passengers AS (
  SELECT PassengerId, Sex, coalesce(Embarked, 'S') AS Embarked,
         nullif(regexp_extract(Name, ' ([A-Za-z]+)\.', 1), '') AS Title, CAST(Pclass AS VARCHAR) AS Pclass
  FROM passenger_train
), joined AS (
  SELECT h.*, p.* EXCLUDE (PassengerId) FROM holdout_scores h LEFT JOIN passengers p USING (PassengerId)
), long AS (
  SELECT model_version, Survived, probability, prediction, 'Sex' AS column_name, Sex AS segment FROM joined
  UNION ALL SELECT model_version, Survived, probability, prediction, 'Embarked', Embarked FROM joined
  UNION ALL SELECT model_version, Survived, probability, prediction, 'Title', Title FROM joined
  UNION ALL SELECT model_version, Survived, probability, prediction, 'Pclass', Pclass FROM joined
), ranked AS (
  SELECT *, rank() OVER w + (count(*) OVER (PARTITION BY model_version, column_name, segment, probability) - 1) / 2.0 AS place
  FROM long WINDOW w AS (PARTITION BY model_version, column_name, segment ORDER BY probability)
)
SELECT model_version, column_name, segment,
       count(*) AS holdout_rows,
       count(*) FILTER (Survived = 1) AS positives,
       count(*) FILTER (prediction = 1) AS predicted_positives,
       avg(CASE WHEN prediction = Survived THEN 1.0 ELSE 0.0 END) AS accuracy,
       coalesce(count(*) FILTER (Survived = 1 AND prediction = 1) / nullif(CAST(count(*) FILTER (Survived = 1) AS DOUBLE), 0), 0) AS class1_recall,
       (sum(place) FILTER (Survived = 1) - count(*) FILTER (Survived = 1) * (count(*) FILTER (Survived = 1) + 1) / 2.0)
         / nullif(CAST(count(*) FILTER (Survived = 1) AS DOUBLE) * count(*) FILTER (Survived = 0), 0) AS auc
FROM ranked GROUP BY ALL
