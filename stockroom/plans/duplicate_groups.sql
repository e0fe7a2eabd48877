-- Active products sharing a name key (outer white space removed, upper-cased) and type; the oldest is master.
WITH a AS (
  SELECT id AS produto_id, upper(regexp_replace(COALESCE(nome, ''), '^[\s\p{Z}\x{FEFF}]+|[\s\p{Z}\x{FEFF}]+$', '', 'g')) AS nome_chave,
         tipo, created_at
  FROM produtos WHERE ativo
), g AS (
  SELECT *, COUNT(*) OVER (PARTITION BY nome_chave, tipo) AS membros,
         FIRST_VALUE(produto_id) OVER (PARTITION BY nome_chave, tipo ORDER BY created_at, produto_id) AS mestre_id
  FROM a
)
SELECT produto_id, nome_chave, tipo, mestre_id, produto_id = mestre_id AS mestre, CAST(membros AS BIGINT) AS membros
FROM g WHERE membros >= 2
