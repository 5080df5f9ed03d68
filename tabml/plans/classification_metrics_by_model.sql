-- Accuracy and class-1 precision, recall and F1 per version; 0 for an empty denominator.
WITH c AS (
  SELECT model_version, count(*) AS n,
         count(*) FILTER (WHERE Survived = 1 AND prediction = 1) AS tp,
         count(*) FILTER (WHERE Survived = 0 AND prediction = 1) AS fp,
         count(*) FILTER (WHERE Survived = 1 AND prediction = 0) AS fn,
         count(*) FILTER (WHERE Survived = 0 AND prediction = 0) AS tn
  FROM holdout_scores GROUP BY model_version
)
SELECT model_version,
       (tp + tn) / n AS accuracy,
       CASE WHEN tp + fp = 0 THEN 0.0 ELSE tp / (tp + fp) END AS class1_precision,
       CASE WHEN tp + fn = 0 THEN 0.0 ELSE tp / (tp + fn) END AS class1_recall,
       CASE WHEN 2 * tp + fp + fn = 0 THEN 0.0 ELSE 2 * tp / (2 * tp + fp + fn) END AS class1_f1
FROM c
