"""Declared schemas of the stored tables and raw feeds.

Quantities are DECIMAL(18,3) so running sums stay exact; timestamps are UTC
instants; raw feeds keep every field as text and are converted with the
parsers in ``stockroom.functions``.
"""

from __future__ import annotations

from pyspark.sql.types import (
    ArrayType,
    BooleanType,
    DateType,
    DecimalType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampType,
)

QTY = DecimalType(18, 3)
SUM_QTY = DecimalType(28, 3)


def _schema(*fields: tuple[str, object]) -> StructType:
    return StructType([StructField(n, t, True) for n, t in fields])


S, B, D, TS, L, I = StringType(), BooleanType(), DateType(), TimestampType(), LongType(), IntegerType()

PRODUTOS = _schema(
    ("id", S), ("nome", S), ("tipo", S), ("codigo", S), ("unidade", S), ("ativo", B),
    ("observacao", S), ("created_at", TS), ("updated_at", TS),
)
MEDICAMENTOS = _schema(
    ("produto_id", S), ("vencimento", D), ("nota_fiscal", S), ("entrada", QTY),
    ("data_fabricacao", D), ("principio_ativo", S), ("dosagem", S), ("forma_farmaceutica", S),
    ("apresentacao", S), ("fabricante", S), ("controlado", B),
)
MATERIAIS = _schema(
    ("id", S), ("produto_id", S), ("vencimento", D), ("nota_fiscal", S), ("entrada", QTY),
    ("data_fabricacao", D), ("fabricante", S),
)
ESTOQUES = _schema(
    ("produto_id", S), ("estoque_inicial", QTY), ("quantidade_atual", QTY),
    ("estoque_minimo", QTY), ("estoque_maximo", QTY), ("updated_at", TS),
)
LOTES = _schema(
    ("id", L), ("produto_id", S), ("numero_lote", S), ("validade", D), ("quantidade", QTY),
    ("data_entrada", TS),
)
MOVIMENTACOES = _schema(
    ("id", L), ("produto_id", S), ("tipo", S), ("quantidade", QTY), ("estoque_anterior", QTY),
    ("estoque_posterior", QTY), ("data", TS), ("observacao", S), ("responsavel_id", S),
    ("origem", S), ("lote_id", L),
)
USUARIOS = _schema(
    ("id", S), ("nome", S), ("email", S), ("usuario", S), ("perfil", S), ("ativo", B),
    ("ultimo_login", TS), ("created_at", TS), ("atualizado_em", TS),
)
IMPORT_ROWS = _schema(
    ("importacao_id", S), ("nome_arquivo", S), ("usuario_id", S), ("recebido_em", TS),
    ("linha", L), ("produto_id", S), ("produto", S), ("tipo", S), ("quantidade", S),
    ("data", S), ("estoquePosterior", S), ("observacao", S), ("motivo", S),
)
MOVEMENT_REQUESTS = _schema(
    ("seq", L), ("acao", S), ("movimentacao_id", L), ("produto_id", S), ("tipo", S),
    ("quantidade", S), ("estoquePosterior", S), ("data", S), ("lote", S), ("validade", S),
    ("data_fabricacao", S), ("observacao", S), ("responsavel_id", S), ("recebido_em", TS),
)
PRODUCT_CHANGES = _schema(
    ("seq", L), ("acao", S), ("id", S), ("nome", S), ("tipo", S), ("codigo", S), ("unidade", S),
    ("ativo", B), ("observacao", S), ("validade", S), ("nf", S), ("entradaQtd", S),
    ("dataFabricacao", S), ("estoqueInicial", S), ("estoqueAtual", S), ("estoqueMinimo", S),
    ("estoqueMaximo", S), ("lote", S), ("recebido_em", TS),
)
USER_CHANGES = _schema(
    ("seq", L), ("acao", S), ("id", S), ("nome", S), ("email", S), ("usuario", S),
    ("perfil", S), ("ativo", B), ("responsavel_id", S), ("recebido_em", TS),
)
CELL = StructType([StructField("kind", S, True), StructField("value", S, True)])
SHEET_GRID = _schema(
    ("file", S), ("sheet", S), ("ano", I), ("mes", I), ("row_idx", I), ("cells", ArrayType(CELL, True)),
)
# Bookkeeping tables written by the jobs.
IMPORTACOES = _schema(
    ("importacao_id", S), ("nome_arquivo", S), ("usuario_id", S), ("data_importacao", TS),
    ("total_registros", L), ("registros_importados", L), ("registros_ignorados", L),
    ("registros_com_erro", L), ("observacoes", S),
)
LOGS_AUDITORIA = _schema(
    ("usuario_id", S), ("acao", S), ("tabela", S), ("chave", S), ("dados_anteriores", S),
    ("dados_novos", S), ("criado_em", TS),
)

TABLES: dict[str, StructType] = {
    "produtos": PRODUTOS,
    "medicamentos": MEDICAMENTOS,
    "materiais": MATERIAIS,
    "estoques": ESTOQUES,
    "lotes": LOTES,
    "movimentacoes": MOVIMENTACOES,
    "usuarios": USUARIOS,
    "import_rows": IMPORT_ROWS,
    "movement_requests": MOVEMENT_REQUESTS,
    "product_changes": PRODUCT_CHANGES,
    "user_changes": USER_CHANGES,
    "sheet_grid": SHEET_GRID,
}

# The tables that hold the inventory itself (what a snapshot dumps).
STORED_TABLES = ("produtos", "medicamentos", "materiais", "estoques", "lotes", "movimentacoes", "usuarios")

#: The network-wide user directory, kept apart from the tables of one pharmacy.
NETWORK_TABLES = {"usuarios_rede": USUARIOS, "user_changes_rede": USER_CHANGES}
