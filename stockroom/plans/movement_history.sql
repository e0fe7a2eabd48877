-- Every movement as a display record (UTC date and time, labels, invoice, lot, user), newest first.
WITH t AS (
  SELECT * FROM (SELECT *, ROW_NUMBER() OVER (PARTITION BY produto_id ORDER BY id) AS rn FROM materiais WHERE produto_id IS NOT NULL) WHERE rn = 1
), lowest AS (
  SELECT produto_id, MIN(numero_lote) AS numero_lote FROM lotes WHERE produto_id IS NOT NULL GROUP BY 1
)
SELECT m.id, strftime(m.data, '%Y-%m-%d') AS data, strftime(m.data, '%H:%M') AS hora, COALESCE(p.nome, '') AS medicamento, m.produto_id,
       CASE WHEN m.tipo = 'entrada' THEN 'Entrada' WHEN m.tipo = 'saida' THEN 'Saída' ELSE 'Ajuste' END AS tipo,
       CAST(COALESCE(m.quantidade, 0) AS DECIMAL(18,3)) AS quantidade,
       CAST(COALESCE(m.estoque_anterior, 0) AS DECIMAL(18,3)) AS "estoqueAnterior",
       CAST(COALESCE(m.estoque_posterior, 0) AS DECIMAL(18,3)) AS "estoquePosterior",
       COALESCE(md.nota_fiscal, t.nota_fiscal, '') AS nf,
       COALESCE(lk.numero_lote, lw.numero_lote, '') AS lote,
       COALESCE(u.nome, '') AS responsavel, COALESCE(m.observacao, '') AS observacao, COALESCE(m.origem, 'manual') AS origem,
       CAST(ROW_NUMBER() OVER (ORDER BY m.data DESC, m.id DESC) AS BIGINT) AS ordem
FROM movimentacoes m
LEFT JOIN produtos p ON p.id = m.produto_id
LEFT JOIN medicamentos md ON md.produto_id = m.produto_id
LEFT JOIN t ON t.produto_id = m.produto_id
LEFT JOIN lotes lk ON lk.id = m.lote_id
LEFT JOIN lowest lw ON lw.produto_id = m.produto_id
LEFT JOIN usuarios u ON u.id = m.responsavel_id
