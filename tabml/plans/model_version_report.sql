-- Logged settings and holdout metrics per version.
WITH c AS (
  SELECT model_version, count(*) AS n,
         count(*) FILTER (WHERE Survived = 1 AND prediction = 1) AS tp,
         count(*) FILTER (WHERE Survived = 0 AND prediction = 1) AS fp,
         count(*) FILTER (WHERE Survived = 1 AND prediction = 0) AS fn,
         count(*) FILTER (WHERE Survived = 0 AND prediction = 0) AS tn
  FROM holdout_scores GROUP BY model_version
), s AS (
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
)
SELECT c.model_version,
       CASE WHEN regexp_full_match(v.num_trees, '[+-]?[0-9]+') THEN TRY_CAST(v.num_trees AS INTEGER) END AS num_trees,
       CASE WHEN regexp_full_match(v.max_depth, '[+-]?[0-9]+') THEN TRY_CAST(v.max_depth AS INTEGER) END AS max_depth,
       CAST(n AS BIGINT) AS holdout_rows, CAST(tp AS BIGINT) AS tp, CAST(fp AS BIGINT) AS fp,
       CAST(fn AS BIGINT) AS fn, CAST(tn AS BIGINT) AS tn,
       (tp + tn) / n AS accuracy,
       CASE WHEN tp + fp = 0 THEN 0.0 ELSE tp / (tp + fp) END AS class1_precision,
       CASE WHEN tp + fn = 0 THEN 0.0 ELSE tp / (tp + fn) END AS class1_recall,
       CASE WHEN 2 * tp + fp + fn = 0 THEN 0.0 ELSE 2 * tp / (2 * tp + fp + fn) END AS class1_f1,
       a.auc
FROM c JOIN a USING (model_version) LEFT JOIN model_versions v USING (model_version)
