-- Active products whose stored stock is below a positive minimum, with the shortfall.
SELECT e.produto_id, p.nome, p.tipo,
       CAST(COALESCE(e.quantidade_atual, 0) AS DECIMAL(18,3)) AS quantidade_atual,
       e.estoque_minimo,
       CAST(e.estoque_minimo - COALESCE(e.quantidade_atual, 0) AS DECIMAL(18,3)) AS falta
FROM estoques e JOIN produtos p ON p.id = e.produto_id
WHERE p.ativo AND e.estoque_minimo > 0 AND COALESCE(e.quantidade_atual, 0) < e.estoque_minimo
