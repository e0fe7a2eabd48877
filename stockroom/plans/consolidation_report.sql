-- Five checks: active products, remaining duplicate groups, lots, stock rows and movements.
WITH k AS (
  SELECT upper(regexp_replace(COALESCE(nome, ''), '^[\s\p{Z}\x{FEFF}]+|[\s\p{Z}\x{FEFF}]+$', '', 'g')) AS chave, tipo
  FROM produtos WHERE ativo
)
SELECT 'Produtos ativos' AS item, CAST(COUNT(*) AS BIGINT) AS qtd FROM produtos WHERE ativo
UNION ALL SELECT 'Duplicados restantes', CAST(COUNT(*) AS BIGINT) FROM (SELECT chave, tipo FROM k GROUP BY 1, 2 HAVING COUNT(*) >= 2)
UNION ALL SELECT 'Lotes', CAST(COUNT(*) AS BIGINT) FROM lotes
UNION ALL SELECT 'Estoques', CAST(COUNT(*) AS BIGINT) FROM estoques
UNION ALL SELECT 'Movimentacoes', CAST(COUNT(*) AS BIGINT) FROM movimentacoes
