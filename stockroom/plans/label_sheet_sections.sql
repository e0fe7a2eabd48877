-- Sheet names labelled by row position: medicines up to row 146, supplies from row 149.
WITH g AS (SELECT DISTINCT ON (file, row_idx) * FROM sheet_grid ORDER BY file, row_idx),
n AS (
  SELECT file, row_idx,
         CASE WHEN cells[1].kind = 's' THEN lower(regexp_replace(cells[1].value, '^[\s\p{Z}\x{FEFF}]+|[\s\p{Z}\x{FEFF}]+$', '', 'g')) END AS nome
  FROM g
)
SELECT file, row_idx, CASE WHEN row_idx <= 146 THEN 'medicamento' ELSE 'material' END AS secao, nome
FROM n WHERE length(nome) >= 2 AND (row_idx <= 146 OR row_idx >= 149)
