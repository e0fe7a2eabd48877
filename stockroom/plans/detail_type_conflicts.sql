-- Products whose detail rows disagree with their type: both, only the other type's, or none.
WITH f AS (
  SELECT p.id, p.tipo,
         EXISTS (SELECT 1 FROM medicamentos m WHERE m.produto_id = p.id) AS tem_medicamento,
         EXISTS (SELECT 1 FROM materiais t WHERE t.produto_id = p.id) AS tem_material
  FROM produtos p
)
SELECT id, tipo, tem_medicamento, tem_material,
       CASE WHEN tem_medicamento AND tem_material THEN 'ambos'
            WHEN COALESCE(tipo = 'material', FALSE) AND tem_medicamento AND NOT tem_material THEN 'tipo_trocado'
            WHEN NOT COALESCE(tipo = 'material', FALSE) AND tem_material AND NOT tem_medicamento THEN 'tipo_trocado'
            WHEN NOT tem_medicamento AND NOT tem_material THEN 'sem_detalhe' END AS situacao
FROM f
WHERE (tem_medicamento AND tem_material)
   OR (NOT tem_medicamento AND NOT tem_material)
   OR (COALESCE(tipo = 'material', FALSE) AND tem_medicamento)
   OR (NOT COALESCE(tipo = 'material', FALSE) AND tem_material)
