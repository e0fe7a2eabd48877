-- The movement export with every filter off: display records with blank invoice and lot, newest first.
SELECT m.id, strftime(m.data, '%Y-%m-%d') AS data, strftime(m.data, '%H:%M') AS hora, COALESCE(p.nome, '') AS medicamento, m.produto_id,
       CASE WHEN m.tipo = 'entrada' THEN 'Entrada' WHEN m.tipo = 'saida' THEN 'Saída' ELSE 'Ajuste' END AS tipo,
       CAST(COALESCE(m.quantidade, 0) AS DECIMAL(18,3)) AS quantidade,
       CAST(COALESCE(m.estoque_anterior, 0) AS DECIMAL(18,3)) AS "estoqueAnterior",
       CAST(COALESCE(m.estoque_posterior, 0) AS DECIMAL(18,3)) AS "estoquePosterior",
       '' AS nf, '' AS lote, COALESCE(u.nome, '') AS responsavel, COALESCE(m.observacao, '') AS observacao,
       COALESCE(m.origem, 'manual') AS origem,
       CAST(ROW_NUMBER() OVER (ORDER BY m.data DESC, m.id DESC) AS BIGINT) AS ordem
FROM movimentacoes m
LEFT JOIN produtos p ON p.id = m.produto_id
LEFT JOIN usuarios u ON u.id = m.responsavel_id
