-- Movements per user and UTC month by type, with the number of distinct products and the user's name.
WITH a AS (
  SELECT responsavel_id, CAST(date_trunc('month', timezone('UTC', data)) AS DATE) AS mes,
         COUNT(*) AS movimentos,
         COUNT(*) FILTER (WHERE tipo = 'entrada') AS entradas,
         COUNT(*) FILTER (WHERE tipo = 'saida') AS saidas,
         COUNT(*) FILTER (WHERE tipo IS NULL OR tipo NOT IN ('entrada', 'saida')) AS ajustes,
         COUNT(DISTINCT produto_id) AS produtos
  FROM movimentacoes GROUP BY 1, 2
)
SELECT a.responsavel_id, u.nome, a.mes, CAST(a.movimentos AS BIGINT) AS movimentos, CAST(a.entradas AS BIGINT) AS entradas,
       CAST(a.saidas AS BIGINT) AS saidas, CAST(a.ajustes AS BIGINT) AS ajustes, CAST(a.produtos AS BIGINT) AS produtos
FROM a LEFT JOIN usuarios u ON u.id = a.responsavel_id
