-- Per arrival day: exact KS test of the Age and Fare of valid request records against the training file.
WITH v AS {{validate_request_records}},
arrivals AS (
  SELECT request_id, CAST(timezone('UTC', min(received_at)) AS DATE) AS arrival_day
  FROM score_requests GROUP BY request_id
), cur AS (
  SELECT a.arrival_day, t.c AS column_name, t.x AS value
  FROM v JOIN arrivals a USING (request_id),
       LATERAL (VALUES ('Age', v.Age), ('Fare', v.Fare)) t(c, x)
  WHERE v.valid AND t.x IS NOT NULL AND NOT isnan(t.x)
), ref AS (
  SELECT t.c AS column_name, t.x AS value FROM passenger_train,
       LATERAL (VALUES ('Age', Age), ('Fare', Fare)) t(c, x)
  WHERE t.x IS NOT NULL AND NOT isnan(t.x)
), refn AS (SELECT column_name, count(*) AS ref_n FROM ref GROUP BY column_name),
curn AS (SELECT arrival_day, column_name, count(*) AS cur_n FROM cur GROUP BY arrival_day, column_name),
refc AS (SELECT column_name, value, count(*) AS r FROM ref GROUP BY column_name, value),
curc AS (SELECT arrival_day, column_name, value, count(*) AS c FROM cur GROUP BY arrival_day, column_name, value),
pts AS (
  SELECT d.arrival_day, rc.column_name, rc.value, rc.r, 0 AS c
  FROM refc rc JOIN (SELECT DISTINCT arrival_day, column_name FROM curc) d USING (column_name)
  UNION ALL
  SELECT arrival_day, column_name, value, 0, c FROM curc
), agg AS (
  SELECT arrival_day, column_name, value, sum(r) AS r, sum(c) AS c FROM pts GROUP BY arrival_day, column_name, value
), cdf AS (
  SELECT arrival_day, column_name, sum(r) OVER w AS rc, sum(c) OVER w AS cc
  FROM agg WINDOW w AS (PARTITION BY arrival_day, column_name ORDER BY value
                        ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW)
), stat AS (
  SELECT cdf.arrival_day, cdf.column_name, CAST(any_value(refn.ref_n) AS BIGINT) AS ref_n,
         CAST(any_value(curn.cur_n) AS BIGINT) AS cur_n,
         max(abs(rc / refn.ref_n - cc / curn.cur_n)) AS statistic
  FROM cdf JOIN refn USING (column_name) JOIN curn USING (arrival_day, column_name)
  GROUP BY cdf.arrival_day, cdf.column_name
), z AS (
  SELECT *, statistic * sqrt(CAST(ref_n AS DOUBLE) * cur_n / (ref_n + cur_n)) AS z FROM stat
), p AS (
  SELECT arrival_day, column_name, ref_n, cur_n, statistic,
         CASE WHEN z < 0.2 THEN 1.0
              ELSE least(greatest(2 * (SELECT sum(CASE WHEN k % 2 = 1 THEN 1 ELSE -1 END * exp(-2 * k * k * z * z))
                                       FROM range(1, 101) r(k)), 0.0), 1.0) END AS p_value
  FROM z
)
SELECT arrival_day, column_name, ref_n, cur_n, statistic, p_value, p_value < 0.05 AS drift FROM p
