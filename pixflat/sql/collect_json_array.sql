WITH m AS (
  SELECT DISTINCT cod_pati_spi.S AS member_code FROM participant_registry
  WHERE cod_spb.S = '{HOME_CODE}' AND ind_pati_spi_ativ.S = 'true' AND cod_pati_spi.S IS NOT NULL
)
SELECT '[' || coalesce(string_agg('"' || member_code || '"', ',' ORDER BY member_code), '') || ']' AS members_json,
       count(*)::INT AS n_members
FROM m
