-- Receipts, issues and resets per product and UTC month.
SELECT produto_id,
       CAST(date_trunc('month', timezone('UTC', data)) AS DATE) AS mes,
       CAST(COUNT(*) FILTER (WHERE tipo = 'entrada') AS BIGINT) AS entradas,
       CAST(COUNT(*) FILTER (WHERE tipo = 'saida') AS BIGINT) AS saidas,
       CAST(COALESCE(SUM(quantidade) FILTER (WHERE tipo = 'entrada'), 0) AS DECIMAL(28,3)) AS quantidade_entrada,
       CAST(COALESCE(SUM(quantidade) FILTER (WHERE tipo = 'saida'), 0) AS DECIMAL(28,3)) AS quantidade_saida,
       CAST(COUNT(*) FILTER (WHERE tipo IS NULL OR tipo NOT IN ('entrada', 'saida')) AS BIGINT) AS ajustes
FROM movimentacoes
WHERE produto_id IS NOT NULL
GROUP BY 1, 2
