"""Snapshots: export round trip, validation rules, confirmed and refused restores."""

from __future__ import annotations

import datetime as dt
import os

from pyspark.sql import functions as F

from stockroom.sources import snapshots
from stockroom.sources.tables import Tables, table_path

NOW = dt.datetime(2026, 3, 4, 5, 6, tzinfo=dt.timezone.utc)


def _tables(spark, root):
    tables = snapshots.read_stored_tables(spark, root)
    ids = tables["produtos"].select(F.col("id").alias("produto_id"))
    for child in ("lotes", "estoques", "movimentacoes"):
        t = tables[child]
        tables[child] = t.join(ids, "produto_id", "left_semi").unionByName(t.filter("produto_id IS NULL")).select(*t.columns)
    return tables


def test_export_round_trip_and_manifest(spark, sf001, tmp_path):
    tables = _tables(spark, sf001)
    snap = str(tmp_path / "snap")
    manifest = {r.tabela: r for r in snapshots.snapshot_export(spark, tables, snap, "completo", NOW).collect()}
    assert set(manifest) == set(tables)
    back = Tables(spark, snap)
    for name, df in tables.items():
        assert manifest[name].linhas == df.count()
        assert manifest[name].nome == "BACKUP_COMPLETO_04-03-2026_0506" and manifest[name].status == "concluido"
        assert manifest[name].tamanho > 0
        restored = back[name]
        assert restored.schema == df.schema
        assert restored.exceptAll(df).count() == 0 and df.exceptAll(restored).count() == 0
    assert snapshots.snapshot_validate(spark, snap).count() == 0


def test_validation_finds_each_rule(spark, sf001, tmp_path):
    tables = _tables(spark, sf001)
    snap = str(tmp_path / "snap")
    snapshots.snapshot_export(spark, tables, snap, "completo", NOW)
    bad = str(tmp_path / "bad")
    # Deliberately corrupted copies of the snapshot, made up for the test.
    p = spark.read.parquet(table_path(snap, "produtos"))
    first_id = p.agg(F.min("id")).first()[0]
    p.withColumn("id", F.when(F.col("id") == first_id, F.lit("not-a-uuid")).otherwise(F.col("id"))).write.parquet(table_path(bad, "produtos"))
    lots = spark.read.parquet(table_path(snap, "lotes"))
    first_lot = lots.agg(F.min("id")).first()[0]
    lots.withColumn("validade", F.when(F.col("id") == first_lot, F.lit("amanhã")).otherwise(F.col("validade").cast("string"))).write.parquet(table_path(bad, "lotes"))
    spark.read.parquet(table_path(snap, "estoques")).limit(3).write.parquet(table_path(bad, "estoques"))
    spark.read.json(os.path.join(snap, "_manifest")).write.json(os.path.join(bad, "_manifest"))
    got = sorted((r.regra, r.tabela, r.chave) for r in snapshots.snapshot_validate(spark, bad).collect())
    assert ("id_invalido", "produtos", "not-a-uuid") in got
    assert ("validade_invalida", "lotes", str(first_lot)) in got
    assert ("contagem_divergente", "estoques", None) in got
    assert ("sem_movimentacoes", "movimentacoes", None) in got


def test_restore_needs_confirmation_and_replaces_all(spark, sf001, tmp_path):
    tables = _tables(spark, sf001)
    snap = str(tmp_path / "snap")
    snapshots.snapshot_export(spark, tables, snap, "completo", NOW)
    refused = snapshots.snapshot_restore(spark, snap, sf001, str(tmp_path / "t0"), False, NOW).collect()
    assert [r.status for r in refused] == ["nao_confirmado"] and not os.path.exists(tmp_path / "t0")
    out = {r.tabela: r for r in snapshots.snapshot_restore(spark, snap, sf001, str(tmp_path / "t1"), True, NOW).collect()}
    assert set(out) == set(tables) and all(r.status == "restaurado" for r in out.values())
    assert os.path.exists(tmp_path / "t1" / "_safety" / "_manifest")
    restored = Tables(spark, str(tmp_path / "t1"))
    for name, df in tables.items():
        assert restored[name].count() == out[name].linhas == df.count()


def test_restore_keeps_orphans_and_absent_tables(spark, sf001, tmp_path):
    tables = snapshots.read_stored_tables(spark, sf001)
    medicines = tables.pop("medicamentos")
    snap = str(tmp_path / "snap")
    snapshots.snapshot_export(spark, tables, snap, "completo", NOW)
    out = {r.tabela: r for r in snapshots.snapshot_restore(spark, snap, sf001, str(tmp_path / "t"), True, NOW).collect()}
    assert all(r.status == "restaurado" for r in out.values()) and set(out) == set(tables)
    restored = Tables(spark, str(tmp_path / "t"))
    assert restored["medicamentos"].exceptAll(medicines).count() == 0 and restored["medicamentos"].count() == medicines.count()
    assert restored["lotes"].count() == tables["lotes"].count()


def test_restore_refuses_lost_products_and_writes_nothing(spark, sf001, tmp_path):
    tables = snapshots.read_stored_tables(spark, sf001)
    used = tables["movimentacoes"].join(tables["produtos"].select(F.col("id").alias("produto_id")), "produto_id").first().produto_id
    tables["produtos"] = tables["produtos"].filter(F.col("id") != used)
    snap = str(tmp_path / "snap")
    snapshots.snapshot_export(spark, tables, snap, "completo", NOW)
    out = snapshots.snapshot_restore(spark, snap, sf001, str(tmp_path / "t"), True, NOW).collect()
    assert out and all(r.status == "falhou" for r in out)
    assert not os.path.exists(tmp_path / "t")
