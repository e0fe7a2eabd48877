-- Products whose stored type differs from the catalog review keyword rule, with both types.
WITH p AS (SELECT id, nome, tipo, lower(regexp_replace(COALESCE(nome, ''), '^[\s\p{Z}\x{FEFF}]+|[\s\p{Z}\x{FEFF}]+$', '', 'g')) AS n FROM produtos)
SELECT id, nome, tipo AS atual, novo FROM (
  SELECT id, nome, tipo,
         CASE WHEN regexp_matches(n, 'bupivacaina|glicose\ 25%|glicose\ 50%|glicose\ 5%|soro\ glicosado|soro\ glicofisiologico|soro\ ringer|solucao\ ringer|solucao\ fisiologica|agua\ para\ injecao|lidocaina|vidracaina') THEN 'medicamento'
              WHEN regexp_matches(n, 'agulha|alcool\ 70|algodao|atadura|avental|caixa\ de\ perfuro|cateter|coletor\ de\ urina|clorexidina|equipo|escova\ degermante|esparadrapo|fio\ cirurgico|fio\ cirúrgico|gazes|gelco|grau\ cirurgico|grau\ cirúrgico|lamina\ de\ bisturi|lâmina\ de\ bisturi|lancita|luva|mascara\ descartavel|mascara\ nebulizacao|mascara\ nebulização|mascara\ nao|mascara\ não|medidor\ de\ pressao|ovidracaina|papel\ grau|papel\ lençol|papel\ toalha|poliflexo|prestobarba|pulseira|scalp|seringa|sonda|soro\ fisiologico|soro\ fisiológico|touca|tipoia|tornerinha|papel\ ecg|pro\-pe|pró\-pé') THEN 'material'
              ELSE 'medicamento' END AS novo
  FROM p
) WHERE tipo IS DISTINCT FROM novo
