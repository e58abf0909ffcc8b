WITH {MEMBERS},
s AS (
  SELECT ispb_participante FROM member_snapshots
  WHERE cache_month = '2024-01'
    AND coalesce(json_valid(ispb_participante) AND json_type(ispb_participante) = 'ARRAY', false)
),
snap AS (
  SELECT DISTINCT json_extract_string(el, '$') AS member_code
  FROM (SELECT unnest(CASE WHEN json_valid(ispb_participante) THEN json_extract(ispb_participante, '$[*]') END) AS el FROM s)
  WHERE json_extract_string(el, '$') IS NOT NULL
)
SELECT coalesce(snap.member_code, members.member_code) AS member_code,
       snap.member_code IS NOT NULL AS in_snapshot, members.member_code IS NOT NULL AS in_registry
FROM snap FULL OUTER JOIN members ON snap.member_code = members.member_code
