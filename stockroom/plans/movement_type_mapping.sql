-- Every raw movement-type spelling with its strict (upload) and lenient (posting) code and its row count.
WITH raw AS (
  SELECT tipo FROM import_rows UNION ALL SELECT tipo FROM movement_requests
), g AS (
  SELECT tipo AS tipo_bruto, COUNT(*) AS linhas FROM raw GROUP BY 1
), n AS (
  SELECT *, strip_accents(lower(regexp_replace(tipo_bruto, '^[\s\p{Z}\x{FEFF}]+|[\s\p{Z}\x{FEFF}]+$', '', 'g'))) AS t FROM g
)
SELECT tipo_bruto,
       CASE WHEN regexp_matches(t, 'entrada|compra|recebimento|devolucao') THEN 'entrada'
            WHEN regexp_matches(t, 'saida|dispensa|consumo|perda') THEN 'saida'
            WHEN regexp_matches(t, 'ajuste|correcao|acerto') THEN 'ajuste' END AS estrito,
       CASE WHEN contains(lower(tipo_bruto), 'entrada') THEN 'entrada'
            WHEN contains(lower(tipo_bruto), 'saida') OR contains(lower(tipo_bruto), 'saída') THEN 'saida'
            ELSE 'ajuste' END AS leniente,
       CAST(linhas AS BIGINT) AS linhas
FROM n
