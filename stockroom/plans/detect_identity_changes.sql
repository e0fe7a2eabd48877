-- Distinct update requests for stored products, flagging a changed name key or code key.
WITH u AS (SELECT DISTINCT ON (seq) * FROM product_changes WHERE acao = 'atualizar' ORDER BY seq),
j AS (
  SELECT u.seq, u.id,
         upper(regexp_replace(COALESCE(u.nome, ''), '^[\s\p{Z}\x{FEFF}]+|[\s\p{Z}\x{FEFF}]+$', '', 'g'))
           <> upper(regexp_replace(COALESCE(p.nome, ''), '^[\s\p{Z}\x{FEFF}]+|[\s\p{Z}\x{FEFF}]+$', '', 'g')) AS nome_mudou,
         upper(regexp_replace(COALESCE(u.codigo, ''), '^[\s\p{Z}\x{FEFF}]+|[\s\p{Z}\x{FEFF}]+$', '', 'g'))
           <> upper(regexp_replace(COALESCE(p.codigo, ''), '^[\s\p{Z}\x{FEFF}]+|[\s\p{Z}\x{FEFF}]+$', '', 'g')) AS codigo_mudou
  FROM u JOIN produtos p ON p.id = u.id
)
SELECT seq, id, nome_mudou, codigo_mudou, nome_mudou OR codigo_mudou AS verificar FROM j
