-- The version with the best exact holdout AUC (ties: highest version) against the production one.
WITH s AS (
  SELECT model_version, probability,
         count(*) FILTER (WHERE Survived = 1) AS pos,
         count(*) FILTER (WHERE Survived = 0) AS neg
  FROM holdout_scores GROUP BY model_version, probability
), cum AS (
  SELECT *, sum(neg) OVER (PARTITION BY model_version ORDER BY probability
                           ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS neg_cum
  FROM s
), a AS (
  SELECT model_version,
         CASE WHEN sum(pos) = 0 OR sum(neg) = 0 THEN NULL
              ELSE sum(pos * (neg_cum - neg / 2.0)) / (sum(pos) * sum(neg)) END AS auc
  FROM cum GROUP BY model_version
), best AS (
  SELECT * FROM a ORDER BY auc DESC NULLS LAST, model_version DESC LIMIT 1
), prod AS (
  SELECT max(model_version) AS previous_production FROM model_versions WHERE stage = 'Production'
)
SELECT best.model_version, best.auc, prod.previous_production,
       coalesce(best.model_version <> prod.previous_production, true) AS promoted
FROM best CROSS JOIN prod
