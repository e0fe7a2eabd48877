-- Detail rows of each table: a duplicate's row moves to its master when the master has none
-- (the earliest-created donor, ties lowest product id); every other row keeps its product.
WITH a AS (
  SELECT id, upper(regexp_replace(COALESCE(nome, ''), '^[\s\p{Z}\x{FEFF}]+|[\s\p{Z}\x{FEFF}]+$', '', 'g')) AS chave, tipo, created_at
  FROM produtos WHERE ativo
), g AS (
  SELECT id, created_at, COUNT(*) OVER (PARTITION BY chave, tipo) AS n,
         FIRST_VALUE(id) OVER (PARTITION BY chave, tipo ORDER BY created_at, id) AS mestre
  FROM a
), m AS (SELECT id, mestre, created_at FROM g WHERE n >= 2),
med AS (
  SELECT m.mestre, bool_or(m.id = m.mestre) AS has_master,
         arg_min(m.id, (m.created_at, m.id)) FILTER (WHERE m.id <> m.mestre) AS donor
  FROM (SELECT DISTINCT produto_id FROM medicamentos WHERE produto_id IS NOT NULL) d JOIN m ON m.id = d.produto_id
  GROUP BY m.mestre
), mat AS (
  SELECT m.mestre, bool_or(m.id = m.mestre) AS has_master,
         arg_min(m.id, (m.created_at, m.id)) FILTER (WHERE m.id <> m.mestre) AS donor
  FROM (SELECT DISTINCT produto_id FROM materiais WHERE produto_id IS NOT NULL) d JOIN m ON m.id = d.produto_id
  GROUP BY m.mestre
)
SELECT 'medicamentos' AS tabela, x.produto_id AS produto_id_original, COALESCE(med.mestre, x.produto_id) AS produto_id
FROM medicamentos x LEFT JOIN med ON NOT med.has_master AND med.donor = x.produto_id
UNION ALL
SELECT 'materiais', x.produto_id, COALESCE(mat.mestre, x.produto_id)
FROM materiais x LEFT JOIN mat ON NOT mat.has_master AND mat.donor = x.produto_id
