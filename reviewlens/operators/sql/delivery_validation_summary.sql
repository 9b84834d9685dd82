-- Lines per entity and validation outcome of the delivered JSON lines.
WITH l AS (
  SELECT file, line, split_part(string_split(file, '/')[-1], '-', 1) AS entity,
         coalesce(CASE WHEN json_valid(line) THEN json_type(line) = 'OBJECT' END, false) AS is_object
  FROM raw_lines WHERE file LIKE '%.json'),
j AS (SELECT entity, is_object, CASE WHEN is_object THEN line END AS line FROM l),
c AS (
  SELECT entity,
    CASE WHEN NOT is_object THEN 'not_json'
         WHEN entity = 'review' AND NOT coalesce(json_type(line, '$.review_id') = 'VARCHAR'
              AND json_extract_string(line, '$.review_id') <> '', false) THEN 'missing_id'
         WHEN entity = 'business' AND coalesce(json_extract_string(line, '$.business_id'), '') = '' THEN 'missing_id'
         WHEN entity = 'user' AND coalesce(json_extract_string(line, '$.user_id'), '') = '' THEN 'missing_id'
         WHEN entity = 'tip' AND (coalesce(json_extract_string(line, '$.user_id'), '') = ''
              OR coalesce(json_extract_string(line, '$.business_id'), '') = '') THEN 'missing_id'
         WHEN entity = 'review' AND NOT coalesce(json_type(line, '$.stars') IN ('UBIGINT', 'BIGINT', 'DOUBLE')
              AND TRY_CAST(json_extract_string(line, '$.stars') AS DOUBLE) IN (1, 2, 3, 4, 5), false) THEN 'bad_stars'
         WHEN entity IN ('review', 'tip') AND NOT coalesce(json_type(line, '$.date') = 'VARCHAR'
              AND regexp_full_match(json_extract_string(line, '$.date'), '[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}')
              AND try_strptime(json_extract_string(line, '$.date'), '%Y-%m-%d %H:%M:%S') IS NOT NULL, false) THEN 'bad_date'
         ELSE 'ok' END AS reason
  FROM j)
SELECT entity, reason, count(*) AS lines FROM c GROUP BY entity, reason ORDER BY entity, reason
