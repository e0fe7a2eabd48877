-- The first ten products by (nome, id) whose name matches one of the job's default patterns, ignoring case.
SELECT id, nome, CAST(ROW_NUMBER() OVER (ORDER BY nome, id) AS BIGINT) AS ordem FROM (
  SELECT id, nome FROM produtos
  WHERE nome ILIKE '%ção%' OR nome ILIKE 'dipirona%' OR nome ILIKE '%água%'
  ORDER BY nome, id LIMIT 10
)
