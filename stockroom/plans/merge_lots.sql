-- Duplicates' lots move to their master; equal lot numbers merge (quantities summed, null as 0; a lone lot keeps its own) and
-- keep the master's own lot, else the earliest-created donor's lot (ties lowest product id, lot id).
WITH a AS (
  SELECT id, upper(regexp_replace(COALESCE(nome, ''), '^[\s\p{Z}\x{FEFF}]+|[\s\p{Z}\x{FEFF}]+$', '', 'g')) AS chave, tipo, created_at
  FROM produtos WHERE ativo
), g AS (
  SELECT id, created_at, COUNT(*) OVER (PARTITION BY chave, tipo) AS n,
         FIRST_VALUE(id) OVER (PARTITION BY chave, tipo ORDER BY created_at, id) AS mestre
  FROM a
), m AS (SELECT id, mestre, created_at, CASE WHEN id = mestre THEN 0 ELSE 1 END AS own FROM g WHERE n >= 2),
l AS (SELECT lotes.*, m.mestre, m.own, m.created_at AS pc FROM lotes JOIN m ON m.id = lotes.produto_id),
merged AS (
  SELECT arg_min_null(id, (own, pc, produto_id, id)) AS lote_id, mestre AS produto_id, numero_lote,
         arg_min_null(validade, (own, pc, produto_id, id)) AS validade,
         CAST(CASE WHEN COUNT(*) = 1 THEN MAX(quantidade) ELSE SUM(COALESCE(quantidade, 0)) END AS DECIMAL(18,3)) AS quantidade,
         arg_min_null(data_entrada, (own, pc, produto_id, id)) AS data_entrada
  FROM l GROUP BY mestre, numero_lote
)
SELECT id AS lote_id, produto_id, numero_lote, validade, quantidade, data_entrada
FROM lotes WHERE produto_id IS NULL OR produto_id NOT IN (SELECT id FROM m)
UNION ALL
SELECT * FROM merged
