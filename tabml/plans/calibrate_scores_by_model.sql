-- The isotonic fit at score i is the largest, over j <= i, of the smallest mean label of scores j to k >= i.
WITH scores AS (
  SELECT model_version, probability, count(*) AS n, sum(Survived) AS pos,
         row_number() OVER (PARTITION BY model_version ORDER BY probability) AS i
  FROM holdout_scores GROUP BY model_version, probability
), sums AS (
  SELECT *, sum(n) OVER w AS n_upto, sum(pos) OVER w AS pos_upto
  FROM scores WINDOW w AS (PARTITION BY model_version ORDER BY i)
), smallest AS (
  SELECT a.model_version, a.i AS j, b.i,
         min((b.pos_upto - a.pos_upto + a.pos) / (b.n_upto - a.n_upto + a.n))
           OVER (PARTITION BY a.model_version, a.i ORDER BY b.i DESC) AS mean
  FROM sums a JOIN sums b ON a.model_version = b.model_version AND a.i <= b.i
)
SELECT model_version, probability, CAST(any_value(n) AS BIGINT) AS holdout_rows,
       CAST(any_value(pos) AS BIGINT) AS positives, CAST(max(mean) AS DOUBLE) AS calibrated
FROM scores JOIN smallest USING (model_version, i)
GROUP BY model_version, probability
