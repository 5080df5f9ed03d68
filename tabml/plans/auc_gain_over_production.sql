-- Change of each passenger's place among the other class, from the production version to another one.
WITH production AS (
  SELECT max(model_version) AS version FROM model_versions WHERE stage = 'Production'
), pairs AS (
  SELECT s.model_version, p.Survived AS y, s.probability AS own, p.probability AS base
  FROM production
  JOIN holdout_scores p ON p.model_version = version
  JOIN holdout_scores s ON s.PassengerId = p.PassengerId AND s.model_version <> version
), changes AS (
  SELECT model_version, y,
         CASE WHEN y = 1
           THEN (sum(1 - y) OVER own_upto - sum(1 - y) OVER own_tied / 2.0
                 - sum(1 - y) OVER base_upto + sum(1 - y) OVER base_tied / 2.0) / sum(1 - y) OVER everyone
           ELSE (sum(y) OVER base_upto - sum(y) OVER base_tied / 2.0
                 - sum(y) OVER own_upto + sum(y) OVER own_tied / 2.0) / sum(y) OVER everyone
         END AS d
  FROM pairs
  WINDOW everyone AS (PARTITION BY model_version),
         own_upto AS (PARTITION BY model_version ORDER BY own RANGE UNBOUNDED PRECEDING),
         own_tied AS (PARTITION BY model_version, own),
         base_upto AS (PARTITION BY model_version ORDER BY base RANGE UNBOUNDED PRECEDING),
         base_tied AS (PARTITION BY model_version, base)
), gains AS (
  SELECT model_version, count(*) AS passengers, avg(d) FILTER (y = 1) AS auc_gain,
         sqrt(var_samp(d) FILTER (y = 1) / count(*) FILTER (y = 1)
              + var_samp(d) FILTER (y = 0) / count(*) FILTER (y = 0)) AS standard_error
  FROM changes GROUP BY model_version
)
SELECT model_version, passengers, auc_gain, standard_error, auc_gain - 1.96 * standard_error AS low,
       auc_gain + 1.96 * standard_error AS high, auc_gain - 1.96 * standard_error > 0 AS better
FROM gains
