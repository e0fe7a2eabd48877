-- Kept and removed rows of each child table; a row is an orphan when its product id is set but unknown.
SELECT 'lotes' AS tabela,
       CAST(COUNT(*) FILTER (WHERE produto_id IS NULL OR produto_id IN (SELECT id FROM produtos)) AS BIGINT) AS mantidos,
       CAST(COUNT(*) FILTER (WHERE produto_id IS NOT NULL AND produto_id NOT IN (SELECT id FROM produtos WHERE id IS NOT NULL)) AS BIGINT) AS removidos
FROM lotes
UNION ALL
SELECT 'estoques',
       CAST(COUNT(*) FILTER (WHERE produto_id IS NULL OR produto_id IN (SELECT id FROM produtos)) AS BIGINT),
       CAST(COUNT(*) FILTER (WHERE produto_id IS NOT NULL AND produto_id NOT IN (SELECT id FROM produtos WHERE id IS NOT NULL)) AS BIGINT)
FROM estoques
UNION ALL
SELECT 'movimentacoes',
       CAST(COUNT(*) FILTER (WHERE produto_id IS NULL OR produto_id IN (SELECT id FROM produtos)) AS BIGINT),
       CAST(COUNT(*) FILTER (WHERE produto_id IS NOT NULL AND produto_id NOT IN (SELECT id FROM produtos WHERE id IS NOT NULL)) AS BIGINT)
FROM movimentacoes
