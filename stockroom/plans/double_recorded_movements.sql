-- The kth manual and the kth imported movement of equal product, type, quantity and UTC day.
WITH m AS (
  SELECT id, produto_id, tipo, quantidade, CAST(timezone('UTC', data) AS DATE) AS dia, COALESCE(origem, 'manual') AS origem
  FROM movimentacoes WHERE produto_id IS NOT NULL AND quantidade IS NOT NULL
), k AS (
  SELECT *, ROW_NUMBER() OVER (PARTITION BY produto_id, tipo, quantidade, dia, origem ORDER BY id) AS k FROM m
)
SELECT a.id AS manual_id, b.id AS importado_id, a.produto_id, a.tipo, a.quantidade, a.dia
FROM k a JOIN k b USING (produto_id, tipo, quantidade, dia, k)
WHERE a.origem = 'manual' AND b.origem = 'importacao'
