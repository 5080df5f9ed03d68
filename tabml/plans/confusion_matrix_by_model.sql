-- Actual against predicted counts per version; the four cells always present.
WITH versions AS (SELECT DISTINCT model_version FROM holdout_scores),
cells AS (SELECT * FROM (VALUES (0, 0), (0, 1), (1, 0), (1, 1)) AS t(actual, predicted))
SELECT v.model_version, c.actual, c.predicted,
       CAST((SELECT count(*) FROM holdout_scores h
             WHERE h.model_version = v.model_version AND h.Survived = c.actual
               AND CAST(h.prediction AS INTEGER) = c.predicted) AS BIGINT) AS row_count
FROM versions v CROSS JOIN cells c
