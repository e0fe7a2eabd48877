-- First failing rule per distinct upload row: unknown product, bad quantity, bad date, unknown type.
WITH r AS (
  SELECT * FROM (
    SELECT *, ROW_NUMBER() OVER (PARTITION BY importacao_id, linha ORDER BY linha) AS rn FROM import_rows
  ) WHERE rn = 1
), p AS (
  SELECT r.*,
         regexp_replace(quantidade, '^[\s\p{Z}\x{FEFF}]+|[\s\p{Z}\x{FEFF}]+$', '', 'g') AS q_t,
         regexp_replace(data, '^[\s\p{Z}\x{FEFF}]+|[\s\p{Z}\x{FEFF}]+$', '', 'g') AS d_t,
         strip_accents(lower(regexp_replace(tipo, '^[\s\p{Z}\x{FEFF}]+|[\s\p{Z}\x{FEFF}]+$', '', 'g'))) AS t_t,
         (r.produto_id IN (SELECT id FROM produtos)) AS known
  FROM r
), v AS (
  SELECT *,
         CASE WHEN regexp_full_match(q_t, '[+-]?[0-9]+(\.[0-9]+)?([eE][+-]?[0-9]+)?') THEN TRY_CAST(TRY_CAST(q_t AS DOUBLE) AS DECIMAL(18,3)) END AS q,
         CASE WHEN regexp_full_match(d_t, '[0-9]{4}-[0-9]{2}-[0-9]{2}') THEN TRY_CAST(d_t AS DATE) END AS d,
         CASE WHEN regexp_matches(t_t, 'entrada|compra|recebimento|devolucao') THEN 'entrada'
              WHEN regexp_matches(t_t, 'saida|dispensa|consumo|perda') THEN 'saida'
              WHEN regexp_matches(t_t, 'ajuste|correcao|acerto') THEN 'ajuste' END AS tp
  FROM p
), m AS (
  SELECT *,
         CASE WHEN produto_id IS NULL OR regexp_replace(produto_id, '^[\s\p{Z}\x{FEFF}]+|[\s\p{Z}\x{FEFF}]+$', '', 'g') = '' OR NOT COALESCE(known, FALSE) THEN 'Produto não encontrado'
              WHEN q IS NULL OR q <= 0 THEN 'Quantidade inválida'
              WHEN d IS NULL THEN 'Data inválida'
              WHEN tp IS NULL THEN 'Tipo de movimentação inválido' END AS reason
  FROM v
)
SELECT importacao_id, linha,
       CASE WHEN produto IS NULL OR produto = '' THEN 'N/A' ELSE produto END AS produto,
       reason IS NULL AS valido, reason AS motivo, tp AS tipo, q AS quantidade,
       CAST(d AS TIMESTAMP) + INTERVAL 12 HOUR AS data
FROM m
