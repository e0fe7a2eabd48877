-- All products in display order: lower-cased name (nulls last), then id.
SELECT id, nome, tipo, CAST(ROW_NUMBER() OVER (ORDER BY lower(nome) ASC NULLS LAST, id) AS BIGINT) AS ordem FROM produtos
