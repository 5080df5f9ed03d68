-- Labels arriving for unlabelled-file passengers, and passengers new to both files, per batch.
SELECT b.batch_id,
       CAST(count(*) FILTER (WHERE t.PassengerId IS NOT NULL AND b.Survived IS NOT NULL) AS BIGINT) AS backfilled_rows,
       CAST(count(DISTINCT b.PassengerId) FILTER (WHERE t.PassengerId IS NOT NULL AND b.Survived IS NOT NULL) AS BIGINT) AS backfilled_ids,
       CAST(count(DISTINCT b.PassengerId) FILTER (WHERE t.PassengerId IS NULL AND r.PassengerId IS NULL) AS BIGINT) AS new_ids
FROM passenger_batches b
LEFT JOIN (SELECT DISTINCT PassengerId FROM passenger_test) t USING (PassengerId)
LEFT JOIN (SELECT DISTINCT PassengerId FROM passenger_train) r USING (PassengerId)
GROUP BY b.batch_id
