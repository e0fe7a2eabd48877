-- Products whose stored stock or stored movement balances disagree with a date-order replay.
WITH m AS (
  SELECT id, produto_id, tipo, data, estoque_anterior AS sa, estoque_posterior AS sp, COALESCE(quantidade, 0) AS q,
         CASE WHEN tipo = 'entrada' THEN COALESCE(quantidade, 0) WHEN tipo = 'saida' THEN -COALESCE(quantidade, 0) ELSE 0 END AS d,
         CASE WHEN tipo IN ('entrada', 'saida') THEN 0 ELSE 1 END AS is_reset
  FROM movimentacoes WHERE produto_id IS NOT NULL
), s AS (
  SELECT *, SUM(is_reset) OVER (PARTITION BY produto_id ORDER BY data, id ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS seg FROM m
), b AS (
  SELECT s.*, MAX(CASE WHEN is_reset = 1 THEN q END) OVER (PARTITION BY produto_id, seg) AS base,
         SUM(d) OVER (PARTITION BY produto_id, seg ORDER BY data, id ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS run
  FROM s
), a AS (
  SELECT b.*, CASE WHEN b.seg = 0 THEN COALESCE(e.estoque_inicial, 0) ELSE b.base END + b.run AS after_, COALESCE(e.estoque_inicial, 0) AS opening
  FROM b LEFT JOIN estoques e ON e.produto_id = b.produto_id
), r AS (
  SELECT *, COALESCE(LAG(after_) OVER (PARTITION BY produto_id ORDER BY data, id), opening) AS before_ FROM a
), per AS (
  SELECT produto_id,
         COUNT(*) FILTER (WHERE sa IS NULL OR sp IS NULL OR sa <> before_ OR sp <> after_) AS divergentes,
         arg_max(after_, (data, id)) AS closing
  FROM r GROUP BY produto_id
), allp AS (
  SELECT COALESCE(per.produto_id, e.produto_id) AS produto_id, e.quantidade_atual AS armazenado,
         CAST(COALESCE(per.closing, e.estoque_inicial, 0) AS DECIMAL(18,3)) AS recalculado, COALESCE(per.divergentes, 0) AS divergentes
  FROM per FULL OUTER JOIN (SELECT * FROM estoques WHERE produto_id IS NOT NULL) e ON e.produto_id = per.produto_id
)
SELECT produto_id, armazenado AS estoque_armazenado, recalculado AS estoque_recalculado,
       CAST(armazenado - recalculado AS DECIMAL(18,3)) AS diferenca, CAST(divergentes AS BIGINT) AS movimentos_divergentes
FROM allp
WHERE armazenado IS NULL OR armazenado <> recalculado OR divergentes > 0
