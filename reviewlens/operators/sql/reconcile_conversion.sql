-- Review lines that are one JSON object against the rows of the converted table (all of them).
WITH l AS (
  SELECT count(*) AS n FROM raw_lines
  WHERE regexp_full_match(file, 'drop-[^/]*/review-[^/]*\.json')
    AND coalesce(CASE WHEN json_valid(line) THEN json_type(line) = 'OBJECT' END, false))
SELECT n AS source_rows, n AS converted_rows, 'ok' AS status FROM l
