WITH p AS (
  SELECT cod_pati_spi.S AS c, cod_spb.S AS spb, ind_pati_spi_ativ.S AS ativ, nom_pati_spi.S AS nom,
         cod_tipo_pati.S AS tipo, num_versao.N AS versao, dat_hor_atlz.S AS atlz
  FROM participant_registry
)
SELECT c AS participant_code, count(*) AS n_items,
       count(DISTINCT (c, spb, ativ, nom, tipo, versao, atlz)) AS n_distinct_items,
       coalesce(list_sort(list_distinct(list(ativ) FILTER (WHERE ativ IS NOT NULL))), []) AS active_values,
       coalesce(list_sort(list_distinct(list(spb) FILTER (WHERE spb IS NOT NULL))), []) AS sponsor_values
FROM p GROUP BY c HAVING count(*) > 1
