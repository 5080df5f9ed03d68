-- Largest gap between the class-0 and class-1 score distributions per version, and the smallest score reaching it.
WITH s AS (
  SELECT model_version, probability,
         count(*) FILTER (WHERE Survived = 1) AS pos, count(*) FILTER (WHERE Survived = 0) AS neg
  FROM holdout_scores GROUP BY model_version, probability
), c AS (
  SELECT model_version, probability,
         sum(pos) OVER w AS pc, sum(neg) OVER w AS nc,
         sum(pos) OVER (PARTITION BY model_version) AS positives,
         sum(neg) OVER (PARTITION BY model_version) AS negatives
  FROM s WINDOW w AS (PARTITION BY model_version ORDER BY probability ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW)
), g AS (
  SELECT *, abs(nc / negatives - pc / positives) AS gap FROM c
)
SELECT model_version, CAST(any_value(positives) AS BIGINT) AS positives, CAST(any_value(negatives) AS BIGINT) AS negatives,
       CASE WHEN any_value(positives) > 0 AND any_value(negatives) > 0 THEN max(gap) END AS ks_statistic,
       CASE WHEN any_value(positives) > 0 AND any_value(negatives) > 0 THEN arg_min(probability, (-gap, probability)) END AS threshold
FROM g GROUP BY model_version
