-- Exact KS drift test per raw numeric column: training file against all arrived batches.
WITH ref AS (
  SELECT c AS column_name, v AS value FROM passenger_train,
    LATERAL (VALUES ('Age', Age), ('Fare', Fare), ('SibSp', CAST(SibSp AS DOUBLE)),
                    ('Parch', CAST(Parch AS DOUBLE)), ('Pclass', CAST(Pclass AS DOUBLE))) t(c, v)
  WHERE v IS NOT NULL AND NOT isnan(v)
), cur AS (
  SELECT c AS column_name, v AS value FROM passenger_batches,
    LATERAL (VALUES ('Age', Age), ('Fare', Fare), ('SibSp', CAST(SibSp AS DOUBLE)),
                    ('Parch', CAST(Parch AS DOUBLE)), ('Pclass', CAST(Pclass AS DOUBLE))) t(c, v)
  WHERE v IS NOT NULL AND NOT isnan(v)
), n AS (
  SELECT column_name, sum(r) AS ref_n, sum(c) AS cur_n FROM (
    SELECT column_name, 1 AS r, 0 AS c FROM ref UNION ALL SELECT column_name, 0, 1 FROM cur
  ) GROUP BY column_name
), pts AS (
  SELECT column_name, value, sum(r) AS r, sum(c) AS c FROM (
    SELECT column_name, value, 1 AS r, 0 AS c FROM ref UNION ALL SELECT column_name, value, 0, 1 FROM cur
  ) GROUP BY column_name, value
), cdf AS (
  SELECT column_name, sum(r) OVER w AS rc, sum(c) OVER w AS cc
  FROM pts WINDOW w AS (PARTITION BY column_name ORDER BY value ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW)
), stat AS (
  SELECT n.column_name, CAST(n.ref_n AS BIGINT) AS ref_n, CAST(n.cur_n AS BIGINT) AS cur_n,
         max(abs(rc / n.ref_n - cc / n.cur_n)) AS statistic
  FROM cdf JOIN n USING (column_name) GROUP BY n.column_name, n.ref_n, n.cur_n
), z AS (
  SELECT *, statistic * sqrt(CAST(ref_n AS DOUBLE) * cur_n / (ref_n + cur_n)) AS z FROM stat
), p AS (
  SELECT column_name, ref_n, cur_n, statistic,
         CASE WHEN z < 0.2 THEN 1.0
              ELSE least(greatest(2 * (SELECT sum(CASE WHEN k % 2 = 1 THEN 1 ELSE -1 END * exp(-2 * k * k * z * z))
                                       FROM range(1, 101) r(k)), 0.0), 1.0) END AS p_value
  FROM z
)
SELECT column_name, ref_n, cur_n, statistic, p_value, p_value < 0.05 AS drift FROM p
