-- Each file's merged products numbered in Portuguese order (accents and case only break ties),
-- then binary name and type, in one sequence; code MAT or MED plus at least three digits.
WITH p AS (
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
), u AS (
WITH g AS (SELECT DISTINCT ON (file, row_idx) * FROM sheet_grid ORDER BY file, row_idx),
h AS (
  SELECT file, ano, mes, generate_subscripts(cells, 1) AS pos, unnest(cells) AS c FROM g WHERE row_idx = 1
), days AS (
  SELECT file, pos, c.value AS rotulo,
         TRY_CAST(printf('%04d-%02d-%02d', ano, mes, TRY_CAST(split_part(regexp_replace(c.value, '^[\s\p{Z}\x{FEFF}]+|[\s\p{Z}\x{FEFF}]+$', '', 'g'), '/', 1) AS INTEGER)) AS DATE) AS data
  FROM h WHERE c.kind = 's' AND regexp_full_match(c.value, '[0-9]+/[0-9]+')
), kept AS (
  SELECT * FROM g
  WHERE row_idx >= 2 AND cells[1].kind = 's' AND COALESCE(regexp_replace(cells[1].value, '^[\s\p{Z}\x{FEFF}]+|[\s\p{Z}\x{FEFF}]+$', '', 'g'), '') <> ''
    AND lower(regexp_replace(cells[1].value, '^[\s\p{Z}\x{FEFF}]+|[\s\p{Z}\x{FEFF}]+$', '', 'g')) <> 'medicamento'
), v AS (
  SELECT file, row_idx, generate_subscripts(cells, 1) AS pos, unnest(cells) AS c FROM kept
), q AS (
  SELECT file, row_idx, pos,
         CASE WHEN regexp_full_match(regexp_replace(c.value, '^[\s\p{Z}\x{FEFF}]+|[\s\p{Z}\x{FEFF}]+$', '', 'g'), '[+-]?[0-9]+(\.[0-9]+)?([eE][+-]?[0-9]+)?')
              THEN TRY_CAST(TRY_CAST(regexp_replace(c.value, '^[\s\p{Z}\x{FEFF}]+|[\s\p{Z}\x{FEFF}]+$', '', 'g') AS DOUBLE) AS DECIMAL(18,3)) END AS quantidade
  FROM v WHERE c.kind = 'n'
)
SELECT q.file, q.row_idx, d.data, d.rotulo, q.quantidade
FROM q JOIN days d ON d.file = q.file AND d.pos = q.pos
WHERE q.quantidade > 0 AND d.data IS NOT NULL
), pk AS (
  SELECT *, lower(nome) AS k FROM p
), uk AS (
  SELECT u.*, pk.tipo, pk.k FROM u JOIN pk ON pk.file = u.file AND pk.row_idx = u.row_idx
), kept AS (
  SELECT * FROM uk WHERE row_idx = (SELECT MIN(x.row_idx) FROM uk x WHERE x.file = uk.file AND x.tipo = uk.tipo AND x.k = uk.k AND x.data = uk.data)
), usage AS (
  SELECT file, tipo, k, COUNT(*) AS dias, SUM(quantidade) AS total FROM kept GROUP BY 1, 2, 3
), merged AS (
  SELECT file, tipo, k, arg_min(nome, row_idx) AS nome,
         arg_min(vencimento, row_idx) FILTER (WHERE vencimento IS NOT NULL) AS vencimento,
         arg_min(nota_fiscal, row_idx) FILTER (WHERE nota_fiscal IS NOT NULL) AS nota_fiscal,
         MAX(entrada) AS entrada, MAX(estoque_inicial) AS estoque_inicial, MAX(estoque_atual) AS estoque_atual
  FROM pk GROUP BY 1, 2, 3
)
, numbered AS (
  SELECT file, tipo, nome, ROW_NUMBER() OVER (PARTITION BY file ORDER BY nome COLLATE pt, nome, tipo) AS numero FROM merged
)
SELECT file, tipo, nome, CAST(numero AS BIGINT) AS numero,
       CASE WHEN tipo = 'material' THEN 'MAT' ELSE 'MED' END
       || CASE WHEN numero < 1000 THEN lpad(CAST(numero AS VARCHAR), 3, '0') ELSE CAST(numero AS VARCHAR) END AS codigo
FROM numbered
