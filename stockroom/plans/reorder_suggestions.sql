-- Active products below a positive minimum, with the quantity up to their maximum (null without a usable one).
SELECT e.produto_id, p.nome, p.tipo,
       CAST(COALESCE(e.quantidade_atual, 0) AS DECIMAL(18,3)) AS quantidade_atual, e.estoque_minimo, e.estoque_maximo,
       CASE WHEN e.estoque_maximo >= e.estoque_minimo THEN e.estoque_maximo - COALESCE(e.quantidade_atual, 0) END AS quantidade_sugerida
FROM estoques e JOIN produtos p ON p.id = e.produto_id
WHERE p.ativo AND e.estoque_minimo > 0 AND COALESCE(e.quantidade_atual, 0) < e.estoque_minimo
