-- The most recently received lot per product; a missing entry time counts as latest, ties by highest id.
SELECT produto_id, lote_id, numero_lote, validade, quantidade FROM (
  SELECT produto_id, id AS lote_id, numero_lote, validade, quantidade,
         ROW_NUMBER() OVER (PARTITION BY produto_id ORDER BY data_entrada DESC NULLS FIRST, id DESC) AS rn
  FROM lotes WHERE produto_id IS NOT NULL
) WHERE rn = 1
