-- Spreadsheet rows as typed product rows: name, expiry serial, invoice, received, opening, current, type.
WITH g AS (SELECT DISTINCT ON (file, row_idx) * FROM sheet_grid ORDER BY file, row_idx),
r AS (
  SELECT * FROM g
  WHERE row_idx >= 2 AND cells[1].kind = 's' AND COALESCE(regexp_replace(cells[1].value, '^[\s\p{Z}\x{FEFF}]+|[\s\p{Z}\x{FEFF}]+$', '', 'g'), '') <> ''
    AND lower(regexp_replace(cells[1].value, '^[\s\p{Z}\x{FEFF}]+|[\s\p{Z}\x{FEFF}]+$', '', 'g')) <> 'medicamento'
), t AS (
  SELECT file, row_idx, regexp_replace(cells[1].value, '^[\s\p{Z}\x{FEFF}]+|[\s\p{Z}\x{FEFF}]+$', '', 'g') AS nome,
         CASE WHEN cells[2].kind = 'n' AND TRY_CAST(cells[2].value AS DOUBLE) > 40000 AND TRY_CAST(cells[2].value AS DOUBLE) < 50000
              THEN DATE '1899-12-30' + CAST(floor(TRY_CAST(cells[2].value AS DOUBLE)) AS INTEGER) END AS vencimento,
         CASE WHEN NOT (cells[3] IS NULL OR cells[3].kind = 'z' OR COALESCE(regexp_replace(cells[3].value, '^[\s\p{Z}\x{FEFF}]+|[\s\p{Z}\x{FEFF}]+$', '', 'g'), '') = '') AND regexp_replace(cells[3].value, '^[\s\p{Z}\x{FEFF}]+|[\s\p{Z}\x{FEFF}]+$', '', 'g') <> 'NF' THEN regexp_replace(cells[3].value, '^[\s\p{Z}\x{FEFF}]+|[\s\p{Z}\x{FEFF}]+$', '', 'g') END AS nota_fiscal,
         CASE WHEN NOT (cells[4] IS NULL OR cells[4].kind = 'z' OR COALESCE(regexp_replace(cells[4].value, '^[\s\p{Z}\x{FEFF}]+|[\s\p{Z}\x{FEFF}]+$', '', 'g'), '') = '') AND regexp_replace(cells[4].value, '^[\s\p{Z}\x{FEFF}]+|[\s\p{Z}\x{FEFF}]+$', '', 'g') <> 'ENT.' THEN CASE WHEN regexp_full_match(regexp_replace(cells[4].value, '^[\s\p{Z}\x{FEFF}]+|[\s\p{Z}\x{FEFF}]+$', '', 'g'), '[+-]?[0-9]+(\.[0-9]+)?([eE][+-]?[0-9]+)?') THEN TRY_CAST(TRY_CAST(regexp_replace(cells[4].value, '^[\s\p{Z}\x{FEFF}]+|[\s\p{Z}\x{FEFF}]+$', '', 'g') AS DOUBLE) AS DECIMAL(18,3)) END END AS entrada,
         CASE WHEN (cells[5] IS NULL OR cells[5].kind = 'z' OR COALESCE(regexp_replace(cells[5].value, '^[\s\p{Z}\x{FEFF}]+|[\s\p{Z}\x{FEFF}]+$', '', 'g'), '') = '') THEN CAST(0 AS DECIMAL(18,3)) ELSE CASE WHEN regexp_full_match(regexp_replace(cells[5].value, '^[\s\p{Z}\x{FEFF}]+|[\s\p{Z}\x{FEFF}]+$', '', 'g'), '[+-]?[0-9]+(\.[0-9]+)?([eE][+-]?[0-9]+)?') THEN TRY_CAST(TRY_CAST(regexp_replace(cells[5].value, '^[\s\p{Z}\x{FEFF}]+|[\s\p{Z}\x{FEFF}]+$', '', 'g') AS DOUBLE) AS DECIMAL(18,3)) END END AS estoque_inicial,
         (cells[6] IS NULL OR cells[6].kind = 'z' OR COALESCE(regexp_replace(cells[6].value, '^[\s\p{Z}\x{FEFF}]+|[\s\p{Z}\x{FEFF}]+$', '', 'g'), '') = '') AS cur_blank, CASE WHEN regexp_full_match(regexp_replace(cells[6].value, '^[\s\p{Z}\x{FEFF}]+|[\s\p{Z}\x{FEFF}]+$', '', 'g'), '[+-]?[0-9]+(\.[0-9]+)?([eE][+-]?[0-9]+)?') THEN TRY_CAST(TRY_CAST(regexp_replace(cells[6].value, '^[\s\p{Z}\x{FEFF}]+|[\s\p{Z}\x{FEFF}]+$', '', 'g') AS DOUBLE) AS DECIMAL(18,3)) END AS cur
  FROM r
)
SELECT file, row_idx, nome,
       CASE WHEN regexp_matches(lower(nome), 'luva|mascara|seringa|gaze|alcool|clorexidina|touca|tipoia|tornerinha|aguja|banda|esparadrapo|papel\ toalha|absorvente|sonda|cateter|escova\ degermante|microporosa|fio\ guia|atadura|equipo|poliflexo|scalp|gelco|lancita|fio\ cirurgico|fio\ cirúrgico|lamin|lâmina|bisturi|coletor\ de\ urina|caixa\ de\ perfuro|papel\ grau|papel\ lençol|avental|ovidracaina|agulha|soro\ fisiologico|soro\ fisiológico|glicose') THEN 'material' ELSE 'medicamento' END AS tipo,
       vencimento, nota_fiscal, entrada, estoque_inicial,
       CASE WHEN cur_blank THEN estoque_inicial ELSE cur END AS estoque_atual
FROM t
