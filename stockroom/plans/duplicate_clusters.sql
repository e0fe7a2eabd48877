-- Connected duplicates: in a (name key, type) group a member without code links to all, so such a
-- group is one cluster; otherwise members cluster by equal codes.
WITH a AS (
  SELECT id, upper(regexp_replace(COALESCE(nome, ''), '^[\s\p{Z}\x{FEFF}]+|[\s\p{Z}\x{FEFF}]+$', '', 'g')) AS chave, tipo,
         upper(regexp_replace(codigo, '^[\s\p{Z}\x{FEFF}]+|[\s\p{Z}\x{FEFF}]+$', '', 'g')) AS code
  FROM produtos WHERE ativo
), w AS (
  SELECT *, MAX(CASE WHEN code IS NULL OR code = '' THEN 1 ELSE 0 END) OVER (PARTITION BY chave, tipo) AS gw FROM a
), k AS (
  SELECT id, chave, tipo, CASE WHEN gw = 1 THEN NULL ELSE code END AS cl FROM w
), sized AS (
  SELECT id, MIN(id) OVER (PARTITION BY chave, tipo, cl) AS cluster_id, COUNT(*) OVER (PARTITION BY chave, tipo, cl) AS membros FROM k
)
SELECT id AS produto_id, cluster_id, CAST(membros AS BIGINT) AS membros FROM sized WHERE membros >= 2
