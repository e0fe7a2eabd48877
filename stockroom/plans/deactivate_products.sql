-- Products named by delete requests: inactive, stamped with their last such request's time.
SELECT r.id, FALSE AS ativo, arg_max(r.recebido_em, r.seq) AS updated_at
FROM product_changes r WHERE r.acao = 'excluir' AND r.id IN (SELECT id FROM produtos)
GROUP BY r.id
