-- For each distinct create/update request, the lowest-id active product with the same name key and
-- type, another id, and (when the request has a code) the same code or none at all.
WITH c AS (
  SELECT DISTINCT ON (seq) seq, id,
         upper(regexp_replace(COALESCE(nome, ''), '^[\s\p{Z}\x{FEFF}]+|[\s\p{Z}\x{FEFF}]+$', '', 'g')) AS chave,
         CASE WHEN tipo = 'material' THEN 'material' ELSE 'medicamento' END AS tipo,
         upper(regexp_replace(codigo, '^[\s\p{Z}\x{FEFF}]+|[\s\p{Z}\x{FEFF}]+$', '', 'g')) AS code
  FROM product_changes WHERE acao IN ('criar', 'atualizar') ORDER BY seq
), s AS (
  SELECT id, nome, upper(regexp_replace(COALESCE(nome, ''), '^[\s\p{Z}\x{FEFF}]+|[\s\p{Z}\x{FEFF}]+$', '', 'g')) AS chave, tipo,
         upper(regexp_replace(codigo, '^[\s\p{Z}\x{FEFF}]+|[\s\p{Z}\x{FEFF}]+$', '', 'g')) AS code, codigo IS NULL AS no_code
  FROM produtos WHERE ativo
), hits AS (
  SELECT c.seq, arg_min(s.id, s.id) AS produto_id, arg_min(s.nome, s.id) AS nome
  FROM c JOIN s ON s.chave = c.chave AND s.tipo = c.tipo AND s.id IS DISTINCT FROM c.id
   AND (COALESCE(c.code, '') = '' OR s.no_code OR s.code = c.code)
  GROUP BY c.seq
)
SELECT c.seq, h.seq IS NOT NULL AS existe, h.produto_id, h.nome FROM c LEFT JOIN hits h ON h.seq = c.seq
