-- One display record per product with its medicine or supply details, stock levels and latest lot.
WITH t AS (
  SELECT * FROM (SELECT *, ROW_NUMBER() OVER (PARTITION BY produto_id ORDER BY id) AS rn FROM materiais WHERE produto_id IS NOT NULL) WHERE rn = 1
), l AS (
  SELECT * FROM (
    SELECT produto_id, numero_lote, ROW_NUMBER() OVER (PARTITION BY produto_id ORDER BY data_entrada DESC NULLS FIRST, id DESC) AS rn
    FROM lotes WHERE produto_id IS NOT NULL
  ) WHERE rn = 1
)
SELECT p.id, p.nome, p.tipo, COALESCE(p.codigo, '') AS codigo,
       CASE WHEN p.tipo = 'material' THEN 'Material' ELSE 'Medicamento' END AS categoria,
       CASE WHEN p.unidade IS NULL OR p.unidade = '' THEN 'unidade' ELSE p.unidade END AS unidade,
       p.ativo, COALESCE(p.observacao, '') AS observacao,
       CAST(COALESCE(e.estoque_inicial, 0) AS DECIMAL(18,3)) AS "estoqueInicial",
       CAST(COALESCE(e.quantidade_atual, 0) AS DECIMAL(18,3)) AS "estoqueAtual",
       CAST(COALESCE(e.estoque_minimo, 0) AS DECIMAL(18,3)) AS "estoqueMinimo",
       CAST(COALESCE(e.estoque_maximo, 0) AS DECIMAL(18,3)) AS "estoqueMaximo",
       COALESCE(l.numero_lote, '') AS lote,
       COALESCE(strftime(COALESCE(m.vencimento, t.vencimento), '%Y-%m-%d'), '') AS validade,
       '' AS localizacao,
       COALESCE(m.nota_fiscal, t.nota_fiscal, '') AS nf,
       CAST(COALESCE(m.entrada, t.entrada, 0) AS DECIMAL(18,3)) AS "entradaQtd",
       COALESCE(m.principio_ativo, '') AS principio_ativo, COALESCE(m.dosagem, '') AS dosagem,
       COALESCE(m.forma_farmaceutica, '') AS forma_farmaceutica, COALESCE(m.apresentacao, '') AS apresentacao,
       COALESCE(NULLIF(m.fabricante, ''), NULLIF(t.fabricante, ''), '') AS fabricante,
       COALESCE(m.controlado, FALSE) AS controlado,
       COALESCE(strftime(COALESCE(m.data_fabricacao, t.data_fabricacao), '%Y-%m-%d'), '') AS "dataFabricacao"
FROM produtos p
LEFT JOIN medicamentos m ON m.produto_id = p.id
LEFT JOIN t ON t.produto_id = p.id
LEFT JOIN estoques e ON e.produto_id = p.id
LEFT JOIN l ON l.produto_id = p.id
