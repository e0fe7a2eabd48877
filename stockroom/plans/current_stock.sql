-- Closing stock per product: the balance after its last movement in (data, id)
-- order, where each reset starts a segment; opening stock when it has none.
WITH m AS (
  SELECT id, produto_id, tipo, data, COALESCE(quantidade, 0) AS q,
         SUM(CASE WHEN tipo NOT IN ('entrada', 'saida') THEN 1 ELSE 0 END)
           OVER (PARTITION BY produto_id ORDER BY data, id ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS seg
  FROM movimentacoes WHERE produto_id IS NOT NULL
), s AS (
  SELECT produto_id, seg,
         MAX(CASE WHEN tipo NOT IN ('entrada', 'saida') THEN q END) AS base,
         SUM(CASE WHEN tipo = 'entrada' THEN q WHEN tipo = 'saida' THEN -q ELSE 0 END) AS delta,
         COUNT(*) AS n
  FROM m GROUP BY produto_id, seg
), last_seg AS (
  SELECT produto_id, MAX(seg) AS seg, SUM(n) AS n FROM s GROUP BY produto_id
), closing AS (
  SELECT l.produto_id,
         CASE WHEN l.seg = 0 THEN COALESCE(e.estoque_inicial, 0) + s.delta ELSE s.base + s.delta END AS estoque_atual,
         l.n AS movimentos
  FROM last_seg l JOIN s ON s.produto_id = l.produto_id AND s.seg = l.seg
  LEFT JOIN estoques e ON e.produto_id = l.produto_id
)
SELECT produto_id, CAST(estoque_atual AS DECIMAL(18,3)) AS estoque_atual, CAST(movimentos AS BIGINT) AS movimentos FROM closing
UNION ALL
SELECT e.produto_id, CAST(COALESCE(e.estoque_inicial, 0) AS DECIMAL(18,3)), CAST(0 AS BIGINT)
FROM estoques e
WHERE e.produto_id IS NOT NULL AND NOT EXISTS (SELECT 1 FROM movimentacoes m WHERE m.produto_id = e.produto_id)
