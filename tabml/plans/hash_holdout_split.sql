-- Holdout bucket from the md5 of '42:' and the key; 80 and above is the holdout.
SELECT PassengerId, bucket, CASE WHEN bucket >= 80 THEN 'holdout' ELSE 'fit' END AS split_name
FROM (
  SELECT PassengerId,
         CAST(CAST(concat('0x', substr(md5(concat('42:', CAST(PassengerId AS VARCHAR))), 1, 8)) AS BIGINT) % 100 AS INTEGER) AS bucket
  FROM passenger_train
)
