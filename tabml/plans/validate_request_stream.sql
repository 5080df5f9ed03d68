-- Every record of the log with its request's client and first arrival.
WITH v AS {{validate_request_records}},
firsts AS (
  SELECT request_id, arg_min(client_id, received_at) AS client_id, min(received_at) AS received_at
  FROM score_requests GROUP BY request_id
)
SELECT v.request_id, v.record_index, f.client_id, f.received_at, v.valid, v.errors,
       v.Pclass, v.Sex, v.Age, v.SibSp, v.Parch, v.Fare, v.Embarked, v.FamilySize, v.IsAlone, v.Title
FROM v JOIN firsts f USING (request_id)
