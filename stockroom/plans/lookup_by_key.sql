-- Keys named by update and delete requests, with whether a product has exactly that id.
WITH k AS (SELECT DISTINCT id FROM product_changes WHERE acao IN ('atualizar', 'excluir') AND id IS NOT NULL)
SELECT k.id, p.id IS NOT NULL AS encontrado, p.nome, p.ativo FROM k LEFT JOIN produtos p ON p.id = k.id
