-- Records of each distinct request checked against the ten typed fields of a scoring record.
WITH r AS (
  SELECT request_id, arg_min(body, received_at) AS body FROM score_requests GROUP BY request_id
), k AS (
  SELECT request_id, trim(body, E' \t\n\r') AS body,
         CASE WHEN NOT json_valid(trim(body, E' \t\n\r')) THEN 'invalid'
              WHEN json_type(trim(body, E' \t\n\r')) = 'OBJECT' THEN 'object'
              WHEN json_type(trim(body, E' \t\n\r')) = 'ARRAY' THEN 'array'
              ELSE 'invalid' END AS kind
  FROM r
), recs AS (
  SELECT request_id, 0 AS record_index, CAST(body AS JSON) AS rec FROM k WHERE kind = 'object'
  UNION ALL
  SELECT request_id, CAST(generate_subscripts(arr, 1) - 1 AS INTEGER), unnest(arr)
  FROM (SELECT request_id, CAST(body AS JSON[]) AS arr FROM k WHERE kind = 'array')
), f AS (
  SELECT request_id, record_index, rec, json_type(rec) = 'OBJECT' AS is_obj,
         json_type(rec, '$.Pclass') AS t_pclass, json_type(rec, '$.Sex') AS t_sex, json_type(rec, '$.Age') AS t_age,
         json_type(rec, '$.SibSp') AS t_sibsp, json_type(rec, '$.Parch') AS t_parch, json_type(rec, '$.Fare') AS t_fare,
         json_type(rec, '$.Embarked') AS t_emb, json_type(rec, '$.FamilySize') AS t_fam,
         json_type(rec, '$.IsAlone') AS t_alone, json_type(rec, '$.Title') AS t_title
  FROM recs
), typed AS (
  SELECT request_id, record_index,
    CASE WHEN NOT is_obj THEN NULL
         WHEN t_pclass IN ('BIGINT', 'UBIGINT', 'DOUBLE') AND TRY_CAST(json_extract(rec, '$.Pclass') AS DOUBLE) = floor(TRY_CAST(json_extract(rec, '$.Pclass') AS DOUBLE))
           THEN TRY_CAST(TRY_CAST(json_extract(rec, '$.Pclass') AS DOUBLE) AS INTEGER)
         WHEN t_pclass = 'VARCHAR' AND regexp_full_match(json_extract_string(rec, '$.Pclass'), '[+-]?[0-9]+')
           THEN TRY_CAST(json_extract_string(rec, '$.Pclass') AS INTEGER) END AS Pclass,
    CASE WHEN is_obj AND t_sex = 'VARCHAR' THEN json_extract_string(rec, '$.Sex') END AS Sex,
    CASE WHEN NOT is_obj THEN NULL
         WHEN t_age IN ('BIGINT', 'UBIGINT', 'DOUBLE') THEN TRY_CAST(json_extract(rec, '$.Age') AS DOUBLE)
         WHEN t_age = 'VARCHAR' AND regexp_full_match(json_extract_string(rec, '$.Age'), '[+-]?[0-9]*\.?[0-9]*')
              AND regexp_matches(json_extract_string(rec, '$.Age'), '[0-9]')
           THEN TRY_CAST(json_extract_string(rec, '$.Age') AS DOUBLE) END AS Age,
    CASE WHEN NOT is_obj THEN NULL
         WHEN t_sibsp IN ('BIGINT', 'UBIGINT', 'DOUBLE') AND TRY_CAST(json_extract(rec, '$.SibSp') AS DOUBLE) = floor(TRY_CAST(json_extract(rec, '$.SibSp') AS DOUBLE))
           THEN TRY_CAST(TRY_CAST(json_extract(rec, '$.SibSp') AS DOUBLE) AS INTEGER)
         WHEN t_sibsp = 'VARCHAR' AND regexp_full_match(json_extract_string(rec, '$.SibSp'), '[+-]?[0-9]+')
           THEN TRY_CAST(json_extract_string(rec, '$.SibSp') AS INTEGER) END AS SibSp,
    CASE WHEN NOT is_obj THEN NULL
         WHEN t_parch IN ('BIGINT', 'UBIGINT', 'DOUBLE') AND TRY_CAST(json_extract(rec, '$.Parch') AS DOUBLE) = floor(TRY_CAST(json_extract(rec, '$.Parch') AS DOUBLE))
           THEN TRY_CAST(TRY_CAST(json_extract(rec, '$.Parch') AS DOUBLE) AS INTEGER)
         WHEN t_parch = 'VARCHAR' AND regexp_full_match(json_extract_string(rec, '$.Parch'), '[+-]?[0-9]+')
           THEN TRY_CAST(json_extract_string(rec, '$.Parch') AS INTEGER) END AS Parch,
    CASE WHEN NOT is_obj THEN NULL
         WHEN t_fare IN ('BIGINT', 'UBIGINT', 'DOUBLE') THEN TRY_CAST(json_extract(rec, '$.Fare') AS DOUBLE)
         WHEN t_fare = 'VARCHAR' AND regexp_full_match(json_extract_string(rec, '$.Fare'), '[+-]?[0-9]*\.?[0-9]*')
              AND regexp_matches(json_extract_string(rec, '$.Fare'), '[0-9]')
           THEN TRY_CAST(json_extract_string(rec, '$.Fare') AS DOUBLE) END AS Fare,
    CASE WHEN is_obj AND t_emb = 'VARCHAR' THEN json_extract_string(rec, '$.Embarked') END AS Embarked,
    CASE WHEN NOT is_obj THEN NULL
         WHEN t_fam IN ('BIGINT', 'UBIGINT', 'DOUBLE') AND TRY_CAST(json_extract(rec, '$.FamilySize') AS DOUBLE) = floor(TRY_CAST(json_extract(rec, '$.FamilySize') AS DOUBLE))
           THEN TRY_CAST(TRY_CAST(json_extract(rec, '$.FamilySize') AS DOUBLE) AS INTEGER)
         WHEN t_fam = 'VARCHAR' AND regexp_full_match(json_extract_string(rec, '$.FamilySize'), '[+-]?[0-9]+')
           THEN TRY_CAST(json_extract_string(rec, '$.FamilySize') AS INTEGER) END AS FamilySize,
    CASE WHEN NOT is_obj THEN NULL
         WHEN t_alone IN ('BIGINT', 'UBIGINT', 'DOUBLE') AND TRY_CAST(json_extract(rec, '$.IsAlone') AS DOUBLE) = floor(TRY_CAST(json_extract(rec, '$.IsAlone') AS DOUBLE))
           THEN TRY_CAST(TRY_CAST(json_extract(rec, '$.IsAlone') AS DOUBLE) AS INTEGER)
         WHEN t_alone = 'VARCHAR' AND regexp_full_match(json_extract_string(rec, '$.IsAlone'), '[+-]?[0-9]+')
           THEN TRY_CAST(json_extract_string(rec, '$.IsAlone') AS INTEGER) END AS IsAlone,
    CASE WHEN is_obj AND t_title = 'VARCHAR' THEN json_extract_string(rec, '$.Title') END AS Title
  FROM f
), checked AS (
  SELECT *, list_filter([
      CASE WHEN Pclass IS NULL THEN 'Pclass' END, CASE WHEN Sex IS NULL THEN 'Sex' END,
      CASE WHEN Age IS NULL THEN 'Age' END, CASE WHEN SibSp IS NULL THEN 'SibSp' END,
      CASE WHEN Parch IS NULL THEN 'Parch' END, CASE WHEN Fare IS NULL THEN 'Fare' END,
      CASE WHEN Embarked IS NULL THEN 'Embarked' END, CASE WHEN FamilySize IS NULL THEN 'FamilySize' END,
      CASE WHEN IsAlone IS NULL THEN 'IsAlone' END, CASE WHEN Title IS NULL THEN 'Title' END], lambda e: e IS NOT NULL) AS errors
  FROM typed
)
SELECT request_id, record_index, len(errors) = 0 AS valid, errors,
       Pclass, Sex, Age, SibSp, Parch, Fare, Embarked, FamilySize, IsAlone, Title
FROM checked
UNION ALL
SELECT request_id, CAST(NULL AS INTEGER), false, ['body'],
       NULL, NULL, NULL, NULL, NULL, NULL, NULL, NULL, NULL, NULL
FROM k WHERE kind = 'invalid'
