-- Stock rows of known products whose lot quantities do not add up to the stored stock.
WITH s AS (
  SELECT produto_id, SUM(COALESCE(quantidade, 0)) AS soma, COUNT(*) AS n FROM lotes WHERE produto_id IS NOT NULL GROUP BY 1
)
SELECT e.produto_id,
       CAST(COALESCE(s.soma, 0) AS DECIMAL(28,3)) AS soma_lotes,
       CAST(COALESCE(s.n, 0) AS BIGINT) AS lotes,
       CAST(COALESCE(e.quantidade_atual, 0) AS DECIMAL(18,3)) AS quantidade_atual,
       CAST(COALESCE(e.quantidade_atual, 0) - COALESCE(s.soma, 0) AS DECIMAL(28,3)) AS diferenca
FROM estoques e LEFT JOIN s ON s.produto_id = e.produto_id
WHERE e.produto_id IN (SELECT id FROM produtos)
  AND COALESCE(e.quantidade_atual, 0) - COALESCE(s.soma, 0) <> 0
