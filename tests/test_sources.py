"""Tests for input feeds, table writes and scratch directories."""

from __future__ import annotations

from datetime import timedelta
from pathlib import Path
from types import SimpleNamespace

import pytest
from pyspark.errors import PySparkException

from tallyhouse.matching.waterfall import match_waterfall
from tallyhouse.operators.reuse import materialize
from tallyhouse.sources.feeds import BANK, read_bank
from tallyhouse.sources.folders import (
    CHECKPOINT_SETTING,
    create_scratch_dir,
    scratch_scope,
    get_shared_dir,
)
from tallyhouse.sources.tables import KeyedTable, Table
from tests.support import multiset, make_df, to_row_multiset


def read_sorted_ids(table):
    return sorted(row.id for row in table.read().collect())


def test_failed_write_leaves_table_unchanged(spark, tmp_path):
    table = Table(spark, str(tmp_path))
    table.replace(spark.range(2), "old")
    with pytest.raises(PySparkException):
        table.replace(
            spark.range(100).selectExpr("if(id = 99, raise_error('lost'), id) AS id"),
            "new",
        )
    assert (table.label(), read_sorted_ids(Table(spark, str(tmp_path)))) == (
        "old",
        [0, 1],
    )

    table.replace(table.read().selectExpr("id + 5 AS id"), "new")
    assert read_sorted_ids(table) == [5, 6]


def test_retried_append_replaces_previous_attempt(spark, tmp_path):
    table = Table(spark, str(tmp_path))
    for label, start_id in [("a", 0), ("b", 1), ("b", 2), ("c", 3)]:
        table.append(spark.range(start_id, start_id + 1), label)
    assert read_sorted_ids(table) == [0, 2, 3]

    table.compact()
    assert (read_sorted_ids(table), table.label(), len(table.folders())) == (
        [0, 2, 3],
        "c",
        1,
    )


def test_append_missing_preserves_duplicates_within_batch(spark, tmp_path):
    table = Table(spark, str(tmp_path))
    for batch in ([1, 1], [1, 1], [1, 1, 1, 2]):
        table.append_missing(make_df(spark, "id", zip(batch)))
    assert read_sorted_ids(table) == [1, 1, 1, 2]


def test_unwritten_table_reads_as_empty_only_with_explicit_schema(spark, tmp_path):
    assert read_sorted_ids(Table(spark, str(tmp_path), "id bigint")) == []
    with pytest.raises(FileNotFoundError):
        Table(spark, str(tmp_path)).read()


def test_keyed_table_returns_latest_row_per_key_across_compactions(
    spark, tmp_path, monkeypatch
):
    monkeypatch.setattr(KeyedTable, "MAX_WRITES", 2)
    table = KeyedTable(spark, str(tmp_path), ["key"])
    for batch in (
        [("a", 1), ("b", 1)],
        [("b", None), ("c", 2)],
        [("a", 3)],
        [("c", 4)],
    ):
        table.upsert(make_df(spark, "key value", batch))
    assert to_row_multiset(
        KeyedTable(spark, str(tmp_path), ["key"]).read()
    ) == multiset(("a", 3), ("b", None), ("c", 4))
    assert to_row_multiset(
        table.read(keys=make_df(spark, "key", zip("ccx")))
    ) == multiset(("c", 4))
    assert len(table.folders()) == 2


def test_small_writes_are_compacted_without_rewriting_large_base(
    spark, tmp_path, monkeypatch
):
    monkeypatch.setattr(Table, "MAX_WRITES", 4)
    monkeypatch.setattr(Table, "RETENTION", timedelta(0))
    table = KeyedTable(spark, str(tmp_path), ["id"])
    table.upsert(spark.range(50_000).selectExpr("id", "xxhash64(id) AS value"))
    base_dirs = table.folders()
    table.upsert(table.read().limit(0), instead_of=spark.range(5, 6))
    for i in range(30):
        table.upsert(make_df(spark, "id value", [(i % 3, i)]))
        assert table.folders()[-1:] == base_dirs and len(list(tmp_path.iterdir())) <= 6
    assert to_row_multiset(table.read().where("id IN (0, 1, 2, 5)")) == multiset(
        (0, 27), (1, 28), (2, 29)
    )


def test_compaction_keeps_appends_idempotent_and_retains_files_from_previous_runs(
    spark, tmp_path, monkeypatch
):
    monkeypatch.setattr(Table, "MAX_WRITES", 3)
    monkeypatch.setattr(Table, "RETENTION", timedelta(0))
    for _ in range(2):
        Table(spark, str(tmp_path)).replace(spark.range(-50_000, 0))
    table = Table(spark, str(tmp_path))
    (previous_run_dir,) = table.superseded_folders()
    for batch_id in sorted([*range(7)] * 2):
        table.append(
            spark.range(batch_id, batch_id + 1, numPartitions=1), f"batch{batch_id}"
        )
    assert read_sorted_ids(table) == list(range(-50_000, 7))
    assert len(table.folders()) <= 3 and previous_run_dir in table.superseded_folders()


def test_feeds_can_be_catalog_tables(spark, small_dir):
    postings_df = read_bank(spark, small_dir)
    spark.sql("CREATE DATABASE feeds")
    postings_df.selectExpr(
        "1 AS extra", *reversed(postings_df.columns)
    ).write.saveAsTable(f"feeds.{BANK}")
    assert to_row_multiset(read_bank(spark, "catalog:feeds")) == to_row_multiset(
        postings_df
    )


def test_materialize_writes_to_shared_dir(spark):
    shared_uri = Path(spark.conf.get(CHECKPOINT_SETTING)).as_uri()
    assert all(
        file.startswith(shared_uri) for file in materialize(spark.range(3)).inputFiles()
    )


def test_scratch_scope_removes_only_dirs_created_within_it(spark):
    existing_dir = create_scratch_dir(spark)
    with scratch_scope():
        scoped_dir = create_scratch_dir(spark)
    assert [
        Path(path).exists()
        for path in (existing_dir, scoped_dir, create_scratch_dir(spark))
    ] == [True, False, True]


def test_job_cleans_up_scratch_dirs_after_publishing(spark, small_dir, tmp_path):
    shared_dir = Path(spark.conf.get(CHECKPOINT_SETTING))
    paths_before = set(shared_dir.iterdir())
    assert not match_waterfall(spark, small_dir, str(tmp_path)).isEmpty()
    assert set(shared_dir.iterdir()) == paths_before


def test_cluster_requires_configured_shared_dir():
    spark_context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(RuntimeError, match=CHECKPOINT_SETTING):
        get_shared_dir(SimpleNamespace(sparkContext=spark_context, conf={}))
