-- Movement count and stored quantity per UTC day, numbered in date order.
WITH d AS (
  SELECT CAST(timezone('UTC', data) AS DATE) AS dia, COUNT(*) AS movimentos, SUM(quantidade) AS quantidade
  FROM movimentacoes GROUP BY 1
)
SELECT dia, CAST(movimentos AS BIGINT) AS movimentos, CAST(quantidade AS DECIMAL(28,3)) AS quantidade,
       CAST(ROW_NUMBER() OVER (ORDER BY dia) AS BIGINT) AS ordem
FROM d
