-- Stored names (lower-cased, untrimmed) of each type missing from that section of every sheet.
WITH g AS (SELECT DISTINCT ON (file, row_idx) * FROM sheet_grid ORDER BY file, row_idx),
n AS (
  SELECT row_idx, CASE WHEN cells[1].kind = 's' THEN lower(regexp_replace(cells[1].value, '^[\s\p{Z}\x{FEFF}]+|[\s\p{Z}\x{FEFF}]+$', '', 'g')) END AS nome
  FROM g
), s AS (
  SELECT DISTINCT CASE WHEN row_idx <= 146 THEN 'medicamento' ELSE 'material' END AS secao, nome
  FROM n WHERE length(nome) >= 2 AND (row_idx <= 146 OR row_idx >= 149)
)
SELECT p.id, p.tipo, lower(p.nome) AS nome FROM produtos p
WHERE p.tipo IN ('medicamento', 'material') AND p.nome IS NOT NULL
  AND NOT EXISTS (SELECT 1 FROM s WHERE s.secao = p.tipo AND s.nome = lower(p.nome))
