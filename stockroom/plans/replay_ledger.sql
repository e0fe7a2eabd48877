-- Before/after balance of every movement: resets start segments; within a segment the
-- balance is the reset's quantity (or the opening stock) plus the signed quantities so far.
WITH m AS (
  SELECT id, produto_id, tipo, data, COALESCE(quantidade, 0) AS q,
         CASE WHEN tipo = 'entrada' THEN COALESCE(quantidade, 0) WHEN tipo = 'saida' THEN -COALESCE(quantidade, 0) ELSE 0 END AS d,
         CASE WHEN tipo IN ('entrada', 'saida') THEN 0 ELSE 1 END AS is_reset
  FROM movimentacoes WHERE produto_id IS NOT NULL
), s AS (
  SELECT *, SUM(is_reset) OVER (PARTITION BY produto_id ORDER BY data, id ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS seg FROM m
), b AS (
  SELECT s.*,
         MAX(CASE WHEN is_reset = 1 THEN q END) OVER (PARTITION BY produto_id, seg) AS base,
         SUM(d) OVER (PARTITION BY produto_id, seg ORDER BY data, id ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS run
  FROM s
), a AS (
  SELECT b.id, b.produto_id, b.data,
         CASE WHEN b.seg = 0 THEN COALESCE(e.estoque_inicial, 0) ELSE b.base END + b.run AS after_
  FROM b LEFT JOIN estoques e ON e.produto_id = b.produto_id
)
SELECT a.id, a.produto_id,
       CAST(COALESCE(LAG(after_) OVER (PARTITION BY a.produto_id ORDER BY a.data, a.id), COALESCE(e.estoque_inicial, 0)) AS DECIMAL(18,3)) AS estoque_anterior,
       CAST(after_ AS DECIMAL(18,3)) AS estoque_posterior
FROM a LEFT JOIN estoques e ON e.produto_id = a.produto_id
