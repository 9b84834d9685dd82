-- Valid delivered review lines parsed against the review schema.
WITH l AS (
  SELECT * FROM raw_lines
  WHERE regexp_full_match(file, 'drop-[^/]*/review-[^/]*\.json')
    AND coalesce(CASE WHEN json_valid(line) THEN json_type(line) = 'OBJECT' END, false)),
v AS (
  SELECT * FROM l
  WHERE coalesce(json_type(line, '$.review_id') = 'VARCHAR' AND json_extract_string(line, '$.review_id') <> '', false)
    AND coalesce(json_type(line, '$.stars') IN ('UBIGINT', 'BIGINT', 'DOUBLE')
        AND TRY_CAST(json_extract_string(line, '$.stars') AS DOUBLE) IN (1, 2, 3, 4, 5), false)
    AND coalesce(json_type(line, '$.date') = 'VARCHAR'
        AND regexp_full_match(json_extract_string(line, '$.date'), '[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}')
        AND try_strptime(json_extract_string(line, '$.date'), '%Y-%m-%d %H:%M:%S') IS NOT NULL, false))
SELECT line_id, file, line_no,
       json_extract_string(line, '$.review_id') AS review_id,
       CASE WHEN json_type(line, '$.user_id') = 'VARCHAR' THEN json_extract_string(line, '$.user_id') END AS user_id,
       CASE WHEN json_type(line, '$.business_id') = 'VARCHAR' THEN json_extract_string(line, '$.business_id') END AS business_id,
       TRY_CAST(json_extract_string(line, '$.stars') AS DOUBLE) AS stars,
       CASE WHEN json_type(line, '$.useful') IN ('UBIGINT', 'BIGINT') THEN TRY_CAST(json_extract_string(line, '$.useful') AS BIGINT) END AS useful,
       CASE WHEN json_type(line, '$.funny') IN ('UBIGINT', 'BIGINT') THEN TRY_CAST(json_extract_string(line, '$.funny') AS BIGINT) END AS funny,
       CASE WHEN json_type(line, '$.cool') IN ('UBIGINT', 'BIGINT') THEN TRY_CAST(json_extract_string(line, '$.cool') AS BIGINT) END AS cool,
       CASE WHEN json_type(line, '$.text') = 'VARCHAR' THEN json_extract_string(line, '$.text') END AS text,
       strptime(json_extract_string(line, '$.date'), '%Y-%m-%d %H:%M:%S') AS date
FROM v
