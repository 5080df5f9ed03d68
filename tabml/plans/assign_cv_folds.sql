-- Fold 0-2 of each fitted-part passenger from md5 of 'cv-fold:' and the key.
SELECT PassengerId,
       CAST(CAST(concat('0x', substr(md5(concat('cv-fold:', CAST(PassengerId AS VARCHAR))), 1, 8)) AS BIGINT) % 3 AS INTEGER) AS fold
FROM passenger_train
WHERE CAST(concat('0x', substr(md5(concat('42:', CAST(PassengerId AS VARCHAR))), 1, 8)) AS BIGINT) % 100 < 80
