-- Movements of non-master duplicate members point at their group's oldest member.
WITH a AS (
  SELECT id, upper(regexp_replace(COALESCE(nome, ''), '^[\s\p{Z}\x{FEFF}]+|[\s\p{Z}\x{FEFF}]+$', '', 'g')) AS chave, tipo, created_at
  FROM produtos WHERE ativo
), g AS (
  SELECT id, COUNT(*) OVER (PARTITION BY chave, tipo) AS n,
         FIRST_VALUE(id) OVER (PARTITION BY chave, tipo ORDER BY created_at, id) AS mestre
  FROM a
)
SELECT m.id, m.produto_id AS produto_id_original,
       CASE WHEN g.n >= 2 AND g.id <> g.mestre THEN g.mestre ELSE m.produto_id END AS produto_id
FROM movimentacoes m LEFT JOIN g ON g.id = m.produto_id
