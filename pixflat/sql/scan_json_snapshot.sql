WITH j AS (
  SELECT cache_month, CASE WHEN json_valid(ispb_participante) THEN ispb_participante END AS doc FROM member_snapshots
),
s AS (SELECT cache_month, doc FROM j WHERE doc IS NOT NULL AND json_type(doc) = 'ARRAY'),
e AS (SELECT cache_month, unnest(json_extract(doc, '$[*]')) AS el FROM s)
SELECT DISTINCT cache_month, json_extract_string(el, '$') AS member_code FROM e
WHERE json_extract_string(el, '$') IS NOT NULL
