-- Exact KS test of mean-filled Age and Fare between processed training and unlabelled rows.
WITH stacked AS (
  SELECT 'train' AS source, Age, Fare FROM passenger_train
  UNION ALL SELECT 'test', Age, Fare FROM passenger_test
), means AS (
  SELECT avg(Age) FILTER (WHERE NOT isnan(Age)) AS age_mean, avg(Fare) FILTER (WHERE NOT isnan(Fare)) AS fare_mean
  FROM stacked
), filled AS (
  SELECT source, c AS column_name, v AS value FROM stacked CROSS JOIN means,
    LATERAL (VALUES ('Age', CASE WHEN Age IS NULL OR isnan(Age) THEN age_mean ELSE Age END),
                    ('Fare', CASE WHEN Fare IS NULL OR isnan(Fare) THEN fare_mean ELSE Fare END)) t(c, v)
), n AS (
  SELECT column_name, count(*) FILTER (WHERE source = 'train') AS ref_n,
         count(*) FILTER (WHERE source = 'test') AS cur_n
  FROM filled GROUP BY column_name
), pts AS (
  SELECT column_name, value, count(*) FILTER (WHERE source = 'train') AS r,
         count(*) FILTER (WHERE source = 'test') AS c
  FROM filled GROUP BY column_name, value
), cdf AS (
  SELECT column_name, sum(r) OVER w AS rc, sum(c) OVER w AS cc
  FROM pts WINDOW w AS (PARTITION BY column_name ORDER BY value ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW)
), stat AS (
  SELECT n.column_name, CAST(n.ref_n AS BIGINT) AS ref_n, CAST(n.cur_n AS BIGINT) AS cur_n,
         max(abs(rc / n.ref_n - cc / n.cur_n)) AS statistic
  FROM cdf JOIN n USING (column_name) GROUP BY n.column_name, n.ref_n, n.cur_n
), z AS (
  SELECT *, statistic * sqrt(CAST(ref_n AS DOUBLE) * cur_n / (ref_n + cur_n)) AS z FROM stat
)
SELECT column_name, ref_n, cur_n, statistic,
       CASE WHEN z < 0.2 THEN 1.0
            ELSE least(greatest(2 * (SELECT sum(CASE WHEN k % 2 = 1 THEN 1 ELSE -1 END * exp(-2 * k * k * z * z))
                                     FROM range(1, 101) r(k)), 0.0), 1.0) END AS p_value
FROM z
