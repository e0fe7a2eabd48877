-- Lots with quantity left of active products, numbered by name, expiry (nulls last), lot number and id.
SELECT l.id AS lote_id, l.produto_id, l.numero_lote, l.validade, l.quantidade, p.nome, p.codigo, p.tipo,
       CAST(ROW_NUMBER() OVER (ORDER BY p.nome, l.validade ASC NULLS LAST, l.numero_lote, l.id) AS BIGINT) AS ordem
FROM lotes l JOIN produtos p ON p.id = l.produto_id
WHERE l.quantidade > 0 AND p.ativo
