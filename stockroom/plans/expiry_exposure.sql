-- Stock in lots that expire from 2026-01-01 on, within 30, 60 and 90 days.
SELECT l.produto_id, ANY_VALUE(p.nome) AS nome,
       COALESCE(SUM(quantidade) FILTER (validade <= DATE '2026-01-31'), 0) AS ate_30,
       COALESCE(SUM(quantidade) FILTER (validade <= DATE '2026-03-02'), 0) AS ate_60,
       SUM(quantidade) AS ate_90
FROM lotes l JOIN produtos p ON p.id = l.produto_id
WHERE quantidade > 0 AND validade BETWEEN DATE '2026-01-01' AND DATE '2026-04-01'
GROUP BY l.produto_id
