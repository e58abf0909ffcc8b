WITH s AS (
  SELECT ispb_participante FROM member_snapshots
  WHERE cache_month = '2024-01'
    AND coalesce(json_valid(ispb_participante) AND json_type(ispb_participante) = 'ARRAY', false)
    AND json_array_length(CASE WHEN json_valid(ispb_participante) THEN ispb_participante END) > 0
),
e AS (SELECT unnest(CASE WHEN json_valid(ispb_participante) THEN json_extract(ispb_participante, '$[*]') END) AS el FROM s)
SELECT DISTINCT json_extract_string(el, '$') AS member_code FROM e WHERE json_extract_string(el, '$') IS NOT NULL
