"""Tests for the streaming jobs across micro-batches, restarts and crashes."""

import json
import os
from pathlib import Path
from urllib.parse import urlparse

import pytest
from pyspark.errors import StreamingQueryException

from epilake.plans.gold import derive_enriched
from epilake.plans.silver import CASES
from epilake.sources.tables import TableFolder
from epilake.storage import files
from epilake.storage.partitioned import PartitionedTable
from epilake.streaming import landing, queries, revisions, totals
from epilake.streaming.runner import STATE_SETTINGS, run_available_now, read_file_stream
from tests.files import read_landed_files, workbook
from tests.support import assert_same_rows, run_sql_definition


def crash_after(
    monkeypatch: pytest.MonkeyPatch, target_class: type, method_name: str
) -> None:
    """Patch a method to raise after it completes, simulating a crash before the checkpoint is committed."""
    original_method = getattr(target_class, method_name)

    def call_then_raise(*args):
        original_method(*args)
        raise RuntimeError("made-up crash")

    monkeypatch.setattr(target_class, method_name, call_then_raise)


def deliver_with_a_crash(spark, df, input_dir: Path, build_writer) -> None:
    """Stream the rows in two batches. The second batch crashes after its write and is replayed on restart."""
    first_df, second_df = df.randomSplit([1.0, 1.0], seed=1)
    first_df.write.parquet(str(input_dir / "first"))
    writer = build_writer(read_file_stream(spark, str(input_dir), df.schema))
    run_available_now(spark, writer)
    second_df.write.parquet(str(input_dir / "second"))
    with pytest.MonkeyPatch.context() as monkeypatch, pytest.raises(
        StreamingQueryException, match="made-up crash"
    ):
        crash_after(monkeypatch, PartitionedTable, "rewrite")
        run_available_now(spark, writer)
    run_available_now(spark, writer)


def test_region_totals_count_replayed_batch_once(spark, messy_dir, warehouse, tmp_path):
    source = TableFolder(spark, messy_dir)
    layer = warehouse.gold
    cases_df = source.read("cases_dataset")
    regions = totals.snapshot_regions(derive_enriched(source))
    deliver_with_a_crash(
        spark,
        cases_df,
        tmp_path,
        lambda stream_df: totals.maintain_totals(stream_df, regions, layer),
    )
    assert_same_rows(
        totals.read_totals(layer), run_sql_definition(messy_dir, "region_totals")
    )


def test_backfill_is_idempotent_after_crash_or_completion(spark, messy_dir, warehouse):
    with pytest.MonkeyPatch.context() as monkeypatch, pytest.raises(
        StreamingQueryException, match="made-up crash"
    ):
        crash_after(monkeypatch, PartitionedTable, "rewrite")
        queries.stream_region_totals(spark, messy_dir, warehouse)
    for _ in range(2):
        assert_same_rows(
            queries.stream_region_totals(spark, messy_dir, warehouse),
            run_sql_definition(messy_dir, "region_totals"),
        )


def test_backfill_runs_multiple_batches_with_rocksdb_and_preserves_session_conf(
    spark, messy_dir, warehouse
):
    queries.stream_silver_cases(spark, messy_dir, warehouse)
    offsets_dir = Path(
        urlparse(warehouse.silver.location).path,
        "_checkpoints",
        revisions.LOG_TABLE,
        "offsets",
    )
    assert sorted(path.name for path in offsets_dir.glob("[0-9]*")) == ["0", "1", "2"]
    assert (
        "RocksDB"
        in json.loads((offsets_dir / "2").read_text().splitlines()[1])["conf"][
            next(iter(STATE_SETTINGS))
        ]
    )
    assert all(spark.conf.get(setting, None) is None for setting in STATE_SETTINGS)


def test_ingestion_ledger_matches_reference_parser(spark, either_dir):
    expected = [
        (file.path, file.table, len(file.header), len(file.records))
        for file in read_landed_files(either_dir)
    ]
    assert_same_rows(queries.stream_landed_files(spark, either_dir), expected)


def test_files_are_ingested_exactly_once_despite_old_mtimes_schema_drift_and_crash(
    spark, tmp_path, warehouse
):
    bronze = landing.StreamingBronzeLayer(warehouse.bronze)

    def write_and_ingest(drop_name: str, contents: dict[str, bytes]) -> None:
        (tmp_path / "landing" / drop_name).mkdir(parents=True)
        for name, content in contents.items():
            (tmp_path / "landing" / drop_name / name).write_bytes(content)
            if drop_name != "a":
                os.utime(tmp_path / "landing" / drop_name / name, (10**9, 10**9))
        run_available_now(
            spark,
            landing.ingest_as_landed(
                landing.arrivals(bronze, f"{tmp_path}/landing/*"), bronze
            ),
        )

    write_and_ingest(
        "a",
        {
            "cases_dataset.csv": b"iso_code,date,new_cases\nx,44197,1\n,,\n",
            "header.csv": b"a;b",
        },
    )
    with pytest.MonkeyPatch.context() as monkeypatch, pytest.raises(
        StreamingQueryException, match="made-up crash"
    ):
        crash_after(monkeypatch, landing.StreamingBronzeLayer, "load_batch")
        rows = [
            ["New Cases", "File Path", "Date", "ISO code"],
            ["many", "own", 44198, "y"],
        ]
        write_and_ingest("b", {"Cases_Dataset.xlsx": workbook(rows)})
    write_and_ingest("c", {"notes.txt": b"no table"})

    assert_same_rows(
        bronze.ledger(),
        [
            ("a/cases_dataset.csv", "CASES_DATASET", 3, 2),
            ("a/header.csv", "HEADER", 2, 0),
            ("b/Cases_Dataset.xlsx", "CASES_DATASET", 4, 1),
        ],
    )
    expected_paths = [("a/cases_dataset.csv", None)] * 2 + [
        ("b/Cases_Dataset.xlsx", "own")
    ]
    assert_same_rows(
        warehouse.bronze.read("CASES_DATASET").select("file_path", "_FILE_PATH"),
        expected_paths,
    )
    cleaned_df = CASES.derive(warehouse.bronze).selectExpr(
        "iso_code", "day(date)", "new_cases"
    )
    assert_same_rows(cleaned_df, [("X", 1, 1), ("Y", 2, None)])
