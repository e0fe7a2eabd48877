-- Stored quantity of each lot against the receipts and issues linked to it.
WITH m AS (
  SELECT lote_id, COALESCE(SUM(quantidade) FILTER (tipo = 'entrada'), 0) AS recebido, COALESCE(SUM(quantidade) FILTER (tipo = 'saida'), 0) AS saido
  FROM movimentacoes WHERE lote_id IS NOT NULL GROUP BY lote_id
)
SELECT COALESCE(l.id, m.lote_id) AS lote_id, l.produto_id, l.numero_lote, l.quantidade, COALESCE(m.recebido, 0) AS recebido, COALESCE(m.saido, 0) AS saido,
       COALESCE(l.quantidade, 0) - (COALESCE(m.recebido, 0) - COALESCE(m.saido, 0)) AS diferenca
FROM lotes l FULL JOIN m ON m.lote_id = l.id
