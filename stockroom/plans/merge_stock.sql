-- Each duplicate group's stock rows become one row of its master: quantities summed (null as 0),
-- levels from the master's row, else from the earliest-created member that has one; other rows unchanged.
WITH a AS (
  SELECT id, upper(regexp_replace(COALESCE(nome, ''), '^[\s\p{Z}\x{FEFF}]+|[\s\p{Z}\x{FEFF}]+$', '', 'g')) AS chave, tipo, created_at
  FROM produtos WHERE ativo
), g AS (
  SELECT id, created_at, COUNT(*) OVER (PARTITION BY chave, tipo) AS n,
         FIRST_VALUE(id) OVER (PARTITION BY chave, tipo ORDER BY created_at, id) AS mestre
  FROM a
), m AS (
  SELECT id, mestre, created_at, CASE WHEN id = mestre THEN 0 ELSE 1 END AS own FROM g WHERE n >= 2
), s AS (
  SELECT e.*, m.mestre, m.own, m.created_at AS pc FROM estoques e JOIN m ON m.id = e.produto_id
), merged AS (
  SELECT mestre AS produto_id,
         CAST(SUM(COALESCE(estoque_inicial, 0)) AS DECIMAL(18,3)) AS estoque_inicial,
         CAST(SUM(COALESCE(quantidade_atual, 0)) AS DECIMAL(18,3)) AS quantidade_atual,
         arg_min_null(estoque_minimo, (own, pc, produto_id)) AS estoque_minimo,
         arg_min_null(estoque_maximo, (own, pc, produto_id)) AS estoque_maximo
  FROM s GROUP BY mestre
)
SELECT produto_id, estoque_inicial, quantidade_atual, estoque_minimo, estoque_maximo
FROM estoques WHERE produto_id IS NULL OR produto_id NOT IN (SELECT id FROM m)
UNION ALL
SELECT * FROM merged
