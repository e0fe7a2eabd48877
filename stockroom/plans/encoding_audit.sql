-- Every character above U+007F in product names with its 1-based code-point position and code.
WITH c AS (
  SELECT id, UNNEST(string_split(nome, '')) AS caractere, UNNEST(range(1, length(nome) + 1)) AS posicao
  FROM produtos WHERE nome IS NOT NULL AND nome <> ''
)
SELECT id, CAST(posicao AS INTEGER) AS posicao, caractere,
       'U+' || CASE WHEN length(h) >= 4 THEN h ELSE lpad(h, 4, '0') END AS codigo
FROM (SELECT *, upper(to_hex(unicode(caractere))) AS h FROM c) WHERE unicode(caractere) > 127
