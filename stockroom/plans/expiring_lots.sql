-- Lots with stock expired or expiring within 90 days of 2026-01-01 (the job's default window).
SELECT l.id AS lote_id, l.produto_id, p.nome, l.numero_lote, l.validade, l.quantidade,
       CAST(l.validade - DATE '2026-01-01' AS INTEGER) AS dias_restantes
FROM lotes l JOIN produtos p ON p.id = l.produto_id
WHERE l.quantidade > 0 AND l.validade IS NOT NULL AND l.validade <= DATE '2026-01-01' + INTERVAL 90 DAY
