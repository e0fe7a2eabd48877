-- Row count of every stored table and raw feed, repeated rows included.
SELECT 'produtos' AS tabela, CAST(COUNT(*) AS BIGINT) AS linhas FROM produtos
UNION ALL SELECT 'medicamentos', CAST(COUNT(*) AS BIGINT) FROM medicamentos
UNION ALL SELECT 'materiais', CAST(COUNT(*) AS BIGINT) FROM materiais
UNION ALL SELECT 'estoques', CAST(COUNT(*) AS BIGINT) FROM estoques
UNION ALL SELECT 'lotes', CAST(COUNT(*) AS BIGINT) FROM lotes
UNION ALL SELECT 'movimentacoes', CAST(COUNT(*) AS BIGINT) FROM movimentacoes
UNION ALL SELECT 'usuarios', CAST(COUNT(*) AS BIGINT) FROM usuarios
UNION ALL SELECT 'import_rows', CAST(COUNT(*) AS BIGINT) FROM import_rows
UNION ALL SELECT 'movement_requests', CAST(COUNT(*) AS BIGINT) FROM movement_requests
UNION ALL SELECT 'product_changes', CAST(COUNT(*) AS BIGINT) FROM product_changes
UNION ALL SELECT 'user_changes', CAST(COUNT(*) AS BIGINT) FROM user_changes
UNION ALL SELECT 'sheet_grid', CAST(COUNT(*) AS BIGINT) FROM sheet_grid
