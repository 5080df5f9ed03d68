-- Exact KS drift test of Age and Fare per arrived batch against the training file.
WITH ref AS (
  SELECT c AS column_name, v AS value FROM passenger_train,
    LATERAL (VALUES ('Age', Age), ('Fare', Fare)) t(c, v) WHERE v IS NOT NULL AND NOT isnan(v)
), cur AS (
  SELECT batch_id, c AS column_name, v AS value FROM passenger_batches,
    LATERAL (VALUES ('Age', Age), ('Fare', Fare)) t(c, v) WHERE v IS NOT NULL AND NOT isnan(v)
), expected AS (
  SELECT DISTINCT batch_id, c AS column_name FROM passenger_batches, (VALUES ('Age'), ('Fare')) t(c)
), refn AS (SELECT column_name, count(*) AS ref_n FROM ref GROUP BY column_name),
curn AS (SELECT batch_id, column_name, count(*) AS cur_n FROM cur GROUP BY batch_id, column_name),
pts AS (
  SELECT batch_id, column_name, value, sum(r) AS r, sum(c) AS c FROM (
    SELECT b.batch_id, r.column_name, r.value, 1 AS r, 0 AS c
    FROM ref r JOIN (SELECT DISTINCT batch_id FROM cur) b ON true
    UNION ALL SELECT batch_id, column_name, value, 0, 1 FROM cur
  ) GROUP BY batch_id, column_name, value
), cdf AS (
  SELECT batch_id, column_name, sum(r) OVER w AS rc, sum(c) OVER w AS cc
  FROM pts WINDOW w AS (PARTITION BY batch_id, column_name ORDER BY value
                        ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW)
), stat AS (
  SELECT cdf.batch_id, cdf.column_name, max(abs(rc / ref_n - cc / cur_n)) AS statistic
  FROM cdf JOIN refn USING (column_name) JOIN curn USING (batch_id, column_name)
  GROUP BY cdf.batch_id, cdf.column_name
), z AS (
  SELECT e.batch_id, e.column_name, CAST(coalesce(refn.ref_n, 0) AS BIGINT) AS ref_n,
         CAST(coalesce(curn.cur_n, 0) AS BIGINT) AS cur_n, stat.statistic,
         stat.statistic * sqrt(CAST(refn.ref_n AS DOUBLE) * curn.cur_n / (refn.ref_n + curn.cur_n)) AS z
  FROM expected e LEFT JOIN refn USING (column_name) LEFT JOIN curn USING (batch_id, column_name)
  LEFT JOIN stat USING (batch_id, column_name)
), p AS (
  SELECT batch_id, column_name, ref_n, cur_n, statistic,
         CASE WHEN statistic IS NULL THEN NULL WHEN z < 0.2 THEN 1.0
              ELSE least(greatest(2 * (SELECT sum(CASE WHEN k % 2 = 1 THEN 1 ELSE -1 END * exp(-2 * k * k * z * z))
                                       FROM range(1, 101) r(k)), 0.0), 1.0) END AS p_value
  FROM z
)
SELECT batch_id, column_name, ref_n, cur_n, statistic, p_value, p_value < 0.05 AS drift FROM p
