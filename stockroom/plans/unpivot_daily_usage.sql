-- One dated issue per kept product row and day column whose cell holds a number above zero.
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
