"""Jobs that write new table versions keep their counting laws and never touch their inputs."""

from __future__ import annotations

import os

import pytest
from pyspark.sql import functions as F

from stockroom.operators import corrections as corr_ops
from stockroom.plans import corrections, dedupe, ingest, ledger
from stockroom.sources.tables import Tables


def test_import_writes_ledger_history_and_audit(spark, sf001, tmp_path):
    target = str(tmp_path / "out")
    ingest.write_import(spark, sf001, target)
    src, out = Tables(spark, sf001), Tables(spark, target)
    outcomes = ingest.import_movements(spark, sf001)
    imported = outcomes.filter(F.col("status") == "importado").count()
    assert out.movimentacoes.count() == src.movimentacoes.count() + imported
    uploads = src.import_rows.select("importacao_id").distinct().count()
    assert out.importacoes_movimentacoes.count() == uploads == out.logs_auditoria.count()
    assert out.quarentena_importacao.count() == outcomes.filter(F.col("status") == "erro").count()
    new = out.movimentacoes.join(src.movimentacoes.select("id"), "id", "left_anti")
    assert new.filter(F.col("origem") != "importacao").count() == 0


def test_deletions_remove_rows_and_replay(spark, sf001, tmp_path):
    target = str(tmp_path / "out")
    corrections.write_deletions(spark, sf001, target)
    src, out = Tables(spark, sf001), Tables(spark, target)
    gone = corrections.delete_movements(spark, sf001).filter(F.col("status") == corr_ops.DELETED).count()
    assert out.movimentacoes.count() == src.movimentacoes.count() - gone
    assert out.logs_auditoria.count() == gone
    asked = {str(r.seq): (r.responsavel_id, r.recebido_em) for r in src.movement_requests.filter("acao = 'excluir'").collect()}
    assert all((r.usuario_id, r.criado_em) == asked[r.chave] for r in out.logs_auditoria.collect())


def test_write_refuses_an_existing_target(spark, sf001, tmp_path):
    target = str(tmp_path / "out")
    ledger.write_replayed_ledger(spark, sf001, target)
    with pytest.raises(Exception):
        ledger.write_replayed_ledger(spark, sf001, target)
    assert os.path.exists(os.path.join(target, "_manifest"))


def test_consolidation_writes_all_six_tables(spark, sf001, tmp_path):
    target = str(tmp_path / "out")
    paths = dedupe.write_consolidated(spark, sf001, target)
    assert set(paths) == {"produtos", "lotes", "estoques", "movimentacoes", "medicamentos", "materiais"}
    assert dedupe.consolidation_report(spark, target).filter(F.col("item") == "Duplicados restantes").first().qtd == 0


def test_orphans_are_not_written(spark, sf001, tmp_path):
    target = str(tmp_path / "out")
    dedupe.write_without_orphans(spark, sf001, target)
    kept = {r.tabela: r.mantidos for r in dedupe.remove_orphans(spark, sf001).collect()}
    assert {n: Tables(spark, target)[n].count() for n in kept} == kept
