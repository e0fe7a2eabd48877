-- The last movement per product by (data, id), with the product name.
SELECT m.produto_id, m.id AS movimentacao_id, m.tipo, m.quantidade, m.data, p.nome AS produto_nome FROM (
  SELECT *, ROW_NUMBER() OVER (PARTITION BY produto_id ORDER BY data DESC, id DESC) AS rn
  FROM movimentacoes WHERE produto_id IS NOT NULL
) m LEFT JOIN produtos p ON p.id = m.produto_id
WHERE m.rn = 1
