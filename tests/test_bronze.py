"""Test bronze ingestion and the end-to-end refresh from landed files. All file contents here are synthetic."""

import re
import shutil
from collections import Counter
from datetime import date, datetime
from decimal import Decimal
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from py4j.protocol import Py4JJavaError
from pyspark.errors import PySparkException

from epilake.definitions import definition
from epilake.operators.reshape import create_literal_df
from epilake.plans import bronze, queries
from epilake.plans.appends import append_files
from epilake.plans.refresh import refresh_from_landing, refresh_from_loaded
from epilake.plans.revisions import get_fact_table
from epilake.session import map_concurrently
from epilake.sources import queries as sources
from epilake.sources.landing import NoInputError, read_landing
from epilake.sources.tables import PANELS, TableFolder
from epilake.storage.layers import IncompleteTableError
from epilake.streaming import queries as streaming
from tests.files import (
    write_landing_files,
    create_landed_files_df,
    normalize_date,
    parse_number,
    build_reference_tables,
    read_landed_files,
    workbook,
)
from tests.support import (
    assert_same_rows,
    run_sql_definition,
    run_sql,
    settings,
    to_tuples,
)


def infer_expected_type(name: str, values: list) -> str:
    non_null_values = [value for value in values if value is not None]
    type_checks = {
        "double": lambda value: parse_number(value) is not None,
        "timestamp": lambda value: isinstance(value, datetime),
        "boolean": lambda value: str(value).lower() in ("true", "false"),
    }
    return next(
        (
            dtype
            for dtype, check in type_checks.items()
            if name != "DATE" and all(map(check, non_null_values))
        ),
        "string",
    )


def classify_record(record: dict) -> str:
    if record.get("ISO_CODE") is None:
        return "null_code"
    if normalize_date(record.get("DATE")) is None:
        return "bad_date"
    return "aggregate" if re.match("(?is)OWID.", str(record["ISO_CODE"])) else "silver"


def test_ingestion_report_matches_reference_reader(spark, either_dir):
    expected = [
        (
            table,
            name,
            infer_expected_type(name, values),
            len(values),
            values.count(None),
        )
        for table, columns in build_reference_tables(
            read_landed_files(either_dir)
        ).items()
        for name, values in columns.items()
    ]
    assert_same_rows(queries.ingest_files_to_bronze(spark, either_dir), expected)


def test_stages_case_files_of_all_formats_with_declared_schema(
    spark, either_dir, warehouse
):
    def cast_value(name: str, value: object) -> object:
        if name == "date":
            return normalize_date(value)
        return parse_number(value) if bronze.CASE_COLUMNS[name] == "double" else value

    files = [
        file for file in read_landed_files(either_dir) if file.table == "CASES_DATASET"
    ]
    rows = [
        (file.path, dict(zip(file.names, record)))
        for file in files
        for record in file.records
    ]
    expected = [
        (
            path,
            *(cast_value(name, row.get(name.upper())) for name in bronze.CASE_COLUMNS),
        )
        for path, row in rows
    ]
    assert_same_rows(queries.ingest_case_files(spark, either_dir, warehouse), expected)
    assert warehouse.staging.names() == ["cases_dataset"]


def write_landed_tables(
    data_dir: str, output_dir: Path, with_history: bool = False
) -> None:
    """Write the reference reader's tables with the matching source schemas, optionally prepending the source rows."""
    for table, columns in build_reference_tables(read_landed_files(data_dir)).items():
        if (source_path := Path(data_dir, f"{table.lower()}.parquet")).exists():
            history, null_column = pq.read_table(source_path), [None] * len(
                columns["ISO_CODE"]
            )
            typed_columns = [
                [
                    value if field.type == pa.string() else parse_number(value)
                    for value in columns.get(field.name.upper(), null_column)
                ]
                for field in history.schema
            ]
            parts = [history] * with_history + [
                pa.table(typed_columns, schema=history.schema)
            ]
            pq.write_table(pa.concat_tables(parts), output_dir / source_path.name)


def test_append_matches_full_fact_rebuild_and_is_idempotent(
    spark, either_dir, tmp_path, warehouse
):
    write_landed_tables(either_dir, tmp_path, with_history=True)
    expected = run_sql_definition(str(tmp_path), "gold_fact_daily")
    appended_df = queries.append_landed_drops(spark, either_dir, warehouse)
    assert_same_rows(appended_df, expected.select(appended_df.columns))

    append_files(read_landing(spark, either_dir), warehouse.silver, warehouse.gold)
    assert_same_rows(get_fact_table(warehouse.gold).read(), expected)


def test_reconciliation_accounts_for_every_file_and_record(spark, either_dir):
    paths = pq.read_table(f"{either_dir}/landed_files.parquet")["file_path"].to_pylist()
    expected = {path: (path, False, *[None] * 8) for path in paths}
    for file in read_landed_files(either_dir):
        status_counts = Counter(
            classify_record(dict(zip(file.names, record))) for record in file.records
        )
        is_panel = file.table.lower() in PANELS
        panel_counts = [
            status_counts[status] if is_panel else None
            for status in ("null_code", "bad_date", "aggregate", "silver")
        ]
        record_counts = (
            len(file.records) + len(file.skipped),
            len(file.skipped),
            len(file.records),
        )
        expected[file.path] = (
            file.path,
            True,
            file.table,
            *record_counts,
            *panel_counts,
        )
    assert_same_rows(
        queries.reconcile_landed_files(spark, either_dir), expected.values()
    )


def test_landing_directory_with_hidden_and_oversized_files_matches_archive(
    spark, empty_dir, tmp_path
):
    text = "iso_code,date,new_cases\n" + "".join(
        f'C{n},2021-07-01,"{n}"\ntoo,many,fields,here\n' for n in range(200)
    )
    sheet = [["iso_code", "date"], *([f"{hash((n, n)):x}", 44378] for n in range(400))]
    contents = {
        "a/cases_dataset.csv": text,
        "b/cases_dataset.xlsx": text,
        "b/tests_dataset.xlsx": workbook(sheet),
    }
    contents |= {
        "a/dump.bin": bytes(5000),
        "a/_extra.csv": "x\n1",
        "a/_long.csv": text,
        "a/empty.csv": "",
    }
    contents |= {
        "b/glued.xlsx": workbook([["x;y"], ["1;2"]]),
        "b/small.csv": "x\n1",
        "b/old/cases_dataset.csv": text,
    }
    archive_dir = f"{tmp_path}/archive"
    landing_dir = write_landing_files(tmp_path / "landing", contents)
    create_landed_files_df(spark, contents).write.parquet(
        f"{archive_dir}/landed_files.parquet"
    )

    def assert_matches_archive(query) -> None:
        assert_same_rows(query(spark, landing_dir), query(spark, archive_dir))

    inspection_queries = [
        sources.discover_landed_files,
        sources.read_delimited_files,
        sources.read_workbooks,
    ]
    inspection_queries += [
        sources.split_glued_columns,
        sources.sanitize_headers,
        sources.landed_header_drift,
    ]
    inspection_queries += [
        sources.skipped_landed_records,
        queries.reconcile_landed_files,
    ]
    ingestion_queries = [
        queries.ingest_files_to_bronze,
        queries.ingest_case_files,
        streaming.stream_landed_files,
    ]
    with settings(spark, {"spark.sql.sources.binaryFile.maxLength": "4000"}):
        map_concurrently(
            spark, assert_matches_archive, ingestion_queries + inspection_queries
        )
        for directory in (archive_dir, landing_dir):
            shutil.copy(f"{empty_dir}/country_payloads.parquet", directory)
        assert_matches_archive(queries.refresh_all)


@pytest.mark.parametrize(
    "refresh", [queries.refresh_all, streaming.refresh_streamed_files]
)
def test_refresh_from_files_matches_reference_fact_table(
    spark, either_dir, tmp_path, refresh
):
    write_landed_tables(either_dir, tmp_path)
    pq.write_table(
        run_sql_definition(either_dir, "flattened_feed"),
        tmp_path / "country_meta.parquet",
    )

    refreshed_df = refresh(spark, either_dir)
    fact_sql = definition("gold_fact_daily")
    enriched_sql = definition("gold_country_enriched")
    regions_sql = f"SELECT iso_code, region FROM ({enriched_sql})"
    statement = f"SELECT {', '.join(refreshed_df.columns)} FROM ({fact_sql}) LEFT JOIN ({regions_sql}) USING (iso_code)"
    assert not refreshed_df.isEmpty()
    assert_same_rows(refreshed_df, run_sql(str(tmp_path), statement))


def test_refresh_handles_missing_source_tables(spark, empty_dir):
    assert queries.refresh_all(spark, empty_dir).isEmpty()


def test_infers_types_across_all_files_of_a_table(spark, warehouse):
    noon = datetime(2021, 7, 1, 12)
    contents = {
        "a/t.xlsx": workbook(
            [["n", "mixed", "flag", "seen", "Date", "none"], [1, 2, True, noon, noon]]
        ),
        "b/T.csv": "date;FLAG;Mixed;N\n44197;FALSE;two; -1e2 \n;;;\n",
    }
    df = bronze.ingest_files(
        create_landed_files_df(spark, contents), warehouse.staging, warehouse.bronze
    )["T"]
    assert_same_rows(
        df.select("N", "MIXED", "FLAG", "SEEN", "DATE", "NONE"),
        [
            (1.0, "2", True, noon, "2021-07-01", None),
            (-100.0, "two", False, None, "2021-01-01", None),
            (None,) * 6,
        ],
    )
    assert dict(df.dtypes)["NONE"] == "double"


def test_explicit_delimiter_and_date_bounds_override_defaults(spark):
    files_df = create_landed_files_df(
        spark, {"a/t.csv": "city, state, land;date\nRio, RJ, BR;2030-1-2"}
    )
    df = bronze.read_tables(
        files_df, delimiter=";", bounds=(date(2030, 1, 1), date.max)
    )["T"]
    assert (df.columns, to_tuples(df)) == (
        ["CITY_STATE_LAND", "DATE"],
        [("Rio, RJ, BR", "2030-01-02")],
    )


def test_read_table_accepts_single_file_or_glob_across_batches(spark, tmp_path):
    contents = {
        "a/sites.csv": b"Beds;Town\n1;x",
        "b/sites.xlsx": workbook([["beds", "town"], [2]]),
        "b/other.csv": b"z\n3",
    }
    for path, content in contents.items():
        (tmp_path / path).parent.mkdir(exist_ok=True)
        (tmp_path / path).write_bytes(content)
    assert to_tuples(bronze.read_table(spark, f"{tmp_path}/a/sites.csv", ";")) == [
        (1.0, "x")
    ]
    assert_same_rows(
        bronze.read_table(spark, f"{tmp_path}/*/sites.*"), [(1.0, "x"), (2.0, None)]
    )
    with pytest.raises(ValueError, match="several tables"):
        bronze.read_table(spark, f"{tmp_path}/b/*")


def test_refresh_rejects_incomplete_bronze_load(spark, empty_dir, warehouse):
    files_df = create_landed_files_df(
        spark, {"a/cases_dataset.csv": "iso_code,date\nX,2021-01-01"}
    )
    payloads_df = TableFolder(spark, empty_dir).read("country_payloads")
    with pytest.raises(PySparkException, match="body"):
        refresh_from_landing(files_df, payloads_df.drop("body"), warehouse)
    with pytest.raises(IncompleteTableError, match="cut short"):
        refresh_from_loaded(warehouse)

    refresh_from_landing(files_df, payloads_df, warehouse)
    assert warehouse.gold.read("gold_trend").count() == 1


def test_reingestion_overwrites_only_its_own_tables_and_none_on_failure(
    spark, warehouse
):
    def ingest(contents: dict) -> dict:
        return bronze.ingest_files(
            create_landed_files_df(spark, contents), warehouse.staging, warehouse.bronze
        )

    ingest({"a/t.csv": "x\n1\n2", "a/retired.csv": "y\n1"})
    assert list(ingest({"b/t.csv": "z\nnew"})) == ["T"]
    with pytest.raises((PySparkException, Py4JJavaError), match="c/u.csv"):
        ingest({"c/t.csv": "z\nnewer", "c/u.csv": b"\xff"})
    assert warehouse.staging.names() == ["retired", "t"]
    assert to_tuples(warehouse.bronze.read("t")) == [("new",)]


def test_ingests_files_with_special_characters_in_names(spark, warehouse):
    contents = {
        "a/x y.csv": "v\n1",
        "a/x-y.csv": "v\n2",
        "a/_é=`.csv": "v\n3",
        "a/blank.csv": "",
    }
    tables = bronze.ingest_files(
        create_landed_files_df(spark, contents), warehouse.staging, warehouse.bronze
    )
    assert {name: to_tuples(df) for name, df in tables.items()} == {
        "X Y": [(1,)],
        "X-Y": [(2,)],
        "_É=`": [(3,)],
        "BLANK": [],
    }
    assert tables["BLANK"].columns == ["_RAW"]


def test_load_staged_normalizes_types_and_is_idempotent(spark, warehouse):
    schema = "`a b` int, `a.b` float, d decimal(3,1), day date, `2nd` timestamp_ntz, ok boolean, note string"
    row = (
        1,
        float("nan"),
        Decimal("1.5"),
        date(2021, 1, 1),
        datetime(2021, 1, 1),
        True,
        "",
    )
    warehouse.staging.overwrite("mixed", create_literal_df(spark, [row], schema))
    for _ in range(2):
        df = bronze.load_staged(warehouse.staging, warehouse.bronze)["MIXED"]
        assert df.columns == ["A_B", "A_B_2", "D", "DAY", "C_2ND", "OK", "NOTE"]
        assert to_tuples(df) == [
            (1.0, None, 1.5, "2021-01-01", datetime(2021, 1, 1), True, "")
        ]


def test_load_staged_raises_on_empty_staging_area(warehouse):
    with pytest.raises(NoInputError):
        bronze.load_staged(warehouse.staging, warehouse.bronze)


def test_stages_feed_and_quarantines_invalid_responses(spark, messy_dir, warehouse):
    feed_df = queries.ingest_country_feed(spark, messy_dir, warehouse)
    assert_same_rows(warehouse.staging.read(bronze.FEED_TABLE), feed_df)
    status_counts_df = (
        warehouse.bronze.read(bronze.FEED_REJECTS_TABLE).groupBy("http_status").count()
    )
    assert_same_rows(status_counts_df, [(200, 4), (429, 1), (503, 1)])
