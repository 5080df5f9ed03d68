-- With at most 1,000 distinct scores per version the binned AUC equals the exact one.
WITH s AS (
  SELECT model_version, probability,
         count(*) FILTER (WHERE Survived = 1) AS pos,
         count(*) FILTER (WHERE Survived = 0) AS neg
  FROM holdout_scores GROUP BY model_version, probability
), c AS (
  SELECT *, sum(neg) OVER (PARTITION BY model_version ORDER BY probability
                           ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS neg_cum
  FROM s
)
SELECT model_version,
       CASE WHEN sum(pos) = 0 OR sum(neg) = 0 THEN NULL
            ELSE sum(pos * (neg_cum - neg / 2.0)) / (sum(pos) * sum(neg)) END AS auc
FROM c GROUP BY model_version
