-- The latest change per product id (highest seq; delivered copies count once).
SELECT seq, acao, id, nome, tipo, codigo, unidade, ativo, observacao, validade, nf, "entradaQtd", "dataFabricacao",
       "estoqueInicial", "estoqueAtual", "estoqueMinimo", "estoqueMaximo", lote, recebido_em
FROM (
  SELECT *, ROW_NUMBER() OVER (PARTITION BY id ORDER BY seq DESC) AS rn
  FROM (SELECT DISTINCT * FROM product_changes WHERE id IS NOT NULL)
) WHERE rn = 1
