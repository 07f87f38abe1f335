"""Tests for reading landed files and feed responses. All file contents, including malformed ones, are synthetic."""

import csv
import io
import json
import random
from collections import Counter, defaultdict
from datetime import datetime

import pytest
from pyspark.errors import PySparkException
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from epilake.operators.reshape import create_literal_df
from epilake.sources import feed, large_text, queries, records
from epilake.sources.landing import NoInputError, get_accepted_files, read_drops
from epilake.sources.workbooks import CHUNK_BYTES, read_workbook_blocks
from tests.files import (
    NULL_MARKERS,
    ParsedFile,
    write_landing_files,
    create_landed_files_df,
    parse_file,
    read_landed_files,
    workbook,
    build_workbook_from_xml,
)
from tests.support import assert_same_rows, get_final_plan, settings, to_tuples


def build_expected_fields(file: ParsedFile) -> list[tuple]:
    return [
        (file.path, row_no, column_no, header, file.delimiter, value)
        for row_no, record in enumerate(file.records, 1)
        for column_no, (header, value) in enumerate(zip(file.header, record), 1)
    ]


def generate_random_text_file(rng: random.Random, n_records: int) -> bytes:
    """Generate ragged CSV records with embedded delimiters, quotes and newlines, mixed with badly quoted lines."""
    buffer = io.StringIO()
    delimiter = rng.choice(",;\t|")
    writer = csv.writer(
        buffer, delimiter=delimiter, lineterminator=rng.choice(["\n", "\r\n"])
    )
    buffer.write(delimiter.join(['"a,;\t|,;\t|,;\t|\n""a"""', " b ", "c"]) + "\n")
    for _ in range(n_records):
        tokens = ["x", "é", " ", "NA", "%s", "\\", delimiter, '"', "\n", "\r\n", "\n\n"]
        writer.writerow(
            "".join(rng.choices(tokens, k=rng.randrange(4)))
            for _ in range(rng.randrange(5))
        )
        buffer.write(rng.choice(["", "", f'5" pipe{delimiter}"closed"early\n']))
    return buffer.getvalue().encode(rng.choice(["utf-8", "utf-8-sig"]))


def test_delimited_files_match_stdlib_parser(spark, either_dir):
    expected = [
        field
        for file in read_landed_files(either_dir)
        if file.sheet is None
        for field in build_expected_fields(file)
    ]
    assert_same_rows(queries.read_delimited_files(spark, either_dir), expected)


def test_csv_embedded_in_workbooks_matches_stdlib_parser(spark, either_dir):
    expected = [
        field
        for file in read_landed_files(either_dir)
        if file.sheet and file.delimiter
        for field in build_expected_fields(file)
    ]
    assert expected
    assert_same_rows(queries.split_glued_columns(spark, either_dir), expected)


def test_workbook_cells_match_reference_parser(spark, either_dir):
    expected = [
        (
            file.path,
            row_no,
            column_no,
            header or "",
            *(
                value if type(value) is cell_type else None
                for cell_type in (str, float, bool, datetime)
            ),
        )
        for file in read_landed_files(either_dir)
        for row_no, row in enumerate((file.sheet or [])[1:], 1)
        for column_no, (header, value) in enumerate(zip(file.sheet[0], row), 1)
        if value is not None and value not in NULL_MARKERS
    ]
    assert_same_rows(queries.read_workbooks(spark, either_dir), expected)


def test_header_names_match_reference_parser(spark, either_dir):
    expected = [
        (file.path, column_no, header, header.strip().lower().replace(" ", "_"), name)
        for file in read_landed_files(either_dir)
        for column_no, (header, name) in enumerate(zip(file.header, file.names), 1)
    ]
    assert_same_rows(queries.sanitize_headers(spark, either_dir), expected)


def test_header_drift_matches_reference_parser(spark, either_dir):
    files = [file for file in read_landed_files(either_dir) if file.header]
    file_counts = Counter(file.table for file in files)
    occurrences_by_column = defaultdict(list)
    for file in files:
        for position, (header, name) in enumerate(zip(file.header, file.names), 1):
            occurrences_by_column[file.table, name].append((header, position))

    expected = []
    for (table, name), occurrences in occurrences_by_column.items():
        headers, positions = zip(*occurrences)
        n_missing = file_counts[table] - len(occurrences)
        expected.append(
            (
                table,
                name,
                len(occurrences),
                n_missing,
                len(set(headers)),
                min(positions),
                max(positions),
            )
        )
    assert_same_rows(queries.landed_header_drift(spark, either_dir), expected)


def assert_skipped_records_match(
    files: list[ParsedFile], skipped_df: DataFrame
) -> None:
    delimiters = {file.path: file.delimiter for file in files}
    actual = [
        (*row[:4], next(csv.reader([row.record], delimiter=delimiters[row.file_path])))
        for row in skipped_df.collect()
    ]
    expected = [
        (file.path, record_no, len(file.header), len(fields), fields)
        for file in files
        for record_no, fields in file.skipped.items()
    ]
    assert expected
    assert_same_rows(actual, expected)


def test_skipped_records_match_reference_parser(spark, either_dir):
    assert_skipped_records_match(
        read_landed_files(either_dir), queries.skipped_landed_records(spark, either_dir)
    )


def test_skipped_records_preserve_quotes_and_line_breaks(spark):
    rng = random.Random(3)
    contents = {f"drop/{n}.csv": generate_random_text_file(rng, n) for n in range(40)}
    contents["drop/glued.xlsx"] = workbook([["a;b"], ["1;2"], [None], ['1;"2;3";4']])
    skipped_df = records.find_skipped_records(
        get_accepted_files(create_landed_files_df(spark, contents))
    )
    assert_skipped_records_match(
        [parse_file(*file) for file in contents.items()], skipped_df
    )


def test_random_text_files_round_trip_without_python_workers(spark):
    rng = random.Random(1)
    contents = {f"drop/{n}.csv": generate_random_text_file(rng, n) for n in range(40)}
    fields_df = records.read_delimited_fields(
        get_accepted_files(create_landed_files_df(spark, contents))
    )
    assert_same_rows(
        fields_df,
        [
            field
            for file in contents.items()
            for field in build_expected_fields(parse_file(*file))
        ],
    )
    assert "Arrow" not in get_final_plan(fields_df)


def test_long_text_file_is_parsed_across_partitions_and_preserves_row_numbers(spark):
    n_records = 8 * records.BLOCK_ROWS + 1
    text = "n,m\n" + "".join(
        f'{n},"x"\ntoo,many,fields\n' for n in range(1, n_records + 1)
    )
    with settings(spark, {"spark.sql.adaptive.coalescePartitions.enabled": "false"}):
        records_df = records.read_records(
            get_accepted_files(create_landed_files_df(spark, {"d/long.csv": text}))
        )
        partition_stats_df = records_df.groupBy(F.spark_partition_id()).agg(
            F.count("*"), F.expr("count_if(values[0] = row_no)")
        )
        _, n_rows, n_correctly_numbered = zip(*partition_stats_df.collect())
    assert sum(n_rows) == sum(n_correctly_numbered) == n_records
    assert max(n_rows) <= 2 * records.BLOCK_ROWS


def test_csv_edge_cases_are_read_without_data_loss(spark):
    long_field = 'many ""quotes"",\n' * 50_000
    contents = {
        "d/long.csv": f'a,b\n"{long_field}",2',
        "d/open.csv": 'a,b\n"1,2\n3,4\n',
        "d/empty.csv": "",
        "d/one.csv": '\n\na\n \n""\n',
    }
    fields_df = records.read_delimited_fields(
        get_accepted_files(create_landed_files_df(spark, contents))
    )
    values = [
        row.value
        for row in fields_df.orderBy("file_path", "row_no", "column_no").collect()
    ]
    assert values == [
        long_field.replace('""', '"'),
        "2",
        " ",
        None,
        '"1',
        "2",
        "3",
        "4",
    ]


@pytest.mark.parametrize("split_bytes", ["40", "700", "1MB"])
def test_large_text_file_records_are_independent_of_split_size(
    spark, tmp_path, monkeypatch, split_bytes
):
    monkeypatch.setattr(large_text, "BLOCK_RECORDS", 7)
    rng = random.Random(2)
    contents = {
        "a [1]+%20.csv": generate_random_text_file(rng, 120),
        "b.CSV": generate_random_text_file(rng, 60),
        "header.csv": b"only;header",
    }
    contents |= {
        "long.csv": b'\r\n\nx,y\n"' + b"line\n" * 60 + b'",1\n2,3',
        "tiny.csv": b"x\n1",
    }
    contents |= {
        "stray.csv": b'x,y\n1;"a,2\n3,"b"\n',
        "_pipe.xlsx": b'id,note\n1,pipe 5;"x\n2,"two\nlines"\n3,ok\n',
    }
    write_landing_files(tmp_path / "drop", contents)

    with settings(spark, {"spark.sql.files.maxPartitionBytes": split_bytes}):
        records_df = records.read_records(
            get_accepted_files(read_drops(spark, f"{tmp_path}/*", large_bytes=5))
        )
        padded_values = F.transform(
            "header", lambda _, position: records.value_at(position)
        )
        rows = to_tuples(
            records_df.orderBy("file_path", "row_no").select(
                "file_path", "header", "row_no", padded_values
            )
        )

    expected_files = [
        parse_file(f"drop/{name}", content)
        for name, content in sorted(contents.items())
    ]
    assert [row for row in rows if row[2]] == [
        (file.path, file.header, *numbered)
        for file in expected_files
        for numbered in enumerate(file.records, 1)
    ]
    assert dict(row[:2] for row in rows) == {
        file.path: file.header for file in expected_files
    }


def test_small_and_large_file_readers_agree_on_random_quotes_and_delimiters(
    spark, tmp_path, monkeypatch
):
    monkeypatch.setattr(large_text, "BLOCK_RECORDS", 2)
    rng = random.Random(4)
    tokens = [*',;|\t"""xé\n\n\r', '""', "\r\n"]
    write_landing_files(
        tmp_path,
        {f"d/{n}.csv": "".join(rng.choices(tokens, k=4 * n)) for n in range(40)},
    )

    def read_with_threshold(large_bytes: int) -> tuple[dict, list]:
        files_df = get_accepted_files(
            read_drops(spark, f"{tmp_path}/*", large_bytes=large_bytes)
        )
        rows = records.read_records(files_df, keep_overlong=True).collect()
        layouts = {row.file_path: (row.delimiter, row.header) for row in rows}
        return layouts, sorted(
            (row.file_path, row.row_no, row.values) for row in rows if row.row_no
        )

    whole_file_result = read_with_threshold(10_000)
    with settings(spark, {"spark.sql.files.maxPartitionBytes": "50"}):
        assert read_with_threshold(0) == whole_file_result


@pytest.mark.parametrize("large_bytes", [5, 500])
def test_unclosed_quote_drops_no_records_in_small_or_large_files(
    spark, tmp_path, large_bytes
):
    (tmp_path / "open.csv").write_text('x,y\n"never closed,4\n5,6\n')
    records_df = records.read_records(
        get_accepted_files(read_drops(spark, str(tmp_path), large_bytes=large_bytes))
    )
    assert_same_rows(
        records_df.dropna(subset="row_no").select("values"),
        [(['"never closed', "4"],), (["5", "6"],)],
    )


@pytest.mark.parametrize(
    "rest", ['"two\nlines","never closed\n{}', 'pipe 5;"x,y\n{}\n"quoted",z']
)
def test_stray_quote_does_not_merge_following_lines_into_one_block(
    spark, tmp_path, monkeypatch, rest
):
    monkeypatch.setattr(large_text, "BLOCK_RECORDS", 10)
    text = "x,y\n" + rest.format("\n".join(f'{n},""' for n in range(200)))
    source = f"file:{tmp_path}/open.csv"
    (tmp_path / "open.csv").write_text(text)
    layouts_df = create_literal_df(
        spark,
        [("d/a.csv", source, ",")],
        "file_path string, large_source string, delimiter string",
    )
    with settings(spark, {"spark.sql.files.maxPartitionBytes": "150"}):
        blocks = [
            block.text
            for block in large_text.read_text_blocks(layouts_df, [source])
            .orderBy("block_no")
            .collect()
        ]
    assert (
        "".join(blocks) == f"{text}\n"
        and max(block.count("\n") for block in blocks) <= 11
    )


def test_large_text_file_is_never_fully_loaded_into_memory(spark, tmp_path):
    (tmp_path / "large.csv").write_text("x\n" + "1\n" * 100)
    (tmp_path / "small.csv").write_text("x\n1\n")
    with settings(spark, {"spark.sql.sources.binaryFile.maxLength": "50"}):
        records_df = records.read_records(
            get_accepted_files(read_drops(spark, str(tmp_path), large_bytes=50))
        )
        assert records_df.dropna(subset="row_no").count() == 101


def test_workbook_reader_handles_common_xlsx_features(spark):
    styles = """
        <numFmts>
            <numFmt numFmtId="164" formatCode="dd/mm/yyyy"/><numFmt numFmtId="165" formatCode='[Red]0.0" days"'/>
        </numFmts>
        <cellStyleXfs><xf numFmtId="14"/></cellStyleXfs>
        <cellXfs><xf/><xf numFmtId="164"/><xf numFmtId="165"/></cellXfs>
    """
    shared_strings = "<si><r><t>ri</t></r><r><t>ch </t></r><rPh><t>hint</t></rPh></si>"
    rows = """
        <row r="1"><c r="A1" t="inlineStr"><is><t> a </t></is></c></row>
        <row r="3">
            <c r="A3" t="s"><v>0</v></c><c r="B3" t="e"><v>#DIV/0!</v></c><c r="AB3" s="1"><v>44197.499999</v></c>
        </row>
        <row>
            <c s="2"><v>1E-3</v></c><c t="str"><f>A1</f><v>NA</v></c><c s="1"/>
            <c t="b"><v>0</v></c><c t="d"><v>2021-07-01</v></c>
        </row>
    """
    serial_date_rows = '<row/><row><c s="1"><v>1</v></c></row>'
    contents = {
        "d/a.xlsx": build_workbook_from_xml(rows, shared_strings, styles),
        "d/b.xlsx": build_workbook_from_xml(
            serial_date_rows, settings='<workbookPr date1904="1"/>'
        ),
    }
    assert_same_rows(
        records.read_workbook_cells(
            get_accepted_files(
                create_landed_files_df(spark, contents | {"d/blank.xlsx": workbook([])})
            )
        ),
        [
            ("d/a.xlsx", 2, 1, " a ", "rich ", None, None, None),
            ("d/a.xlsx", 2, 28, "", None, None, None, datetime(2021, 1, 1, 12)),
            ("d/a.xlsx", 3, 1, " a ", None, 0.001, None, None),
            ("d/a.xlsx", 3, 4, "", None, None, False, None),
            ("d/a.xlsx", 3, 5, "", None, None, None, datetime(2021, 7, 1)),
            ("d/b.xlsx", 1, 1, "", None, None, None, datetime(1904, 1, 2)),
        ],
    )


def test_long_sheets_are_read_in_chunks_and_preserve_row_numbers(spark):
    row_numbers = range(1, CHUNK_BYTES // 20)
    every_other_row = "".join(
        f'<row r="{n + 1}"><c><v>{n}</v></c><c><v>0</v></c></row>'
        for n in range(0, row_numbers[-1] + 1, 2)
    )
    contents = {
        "d/proper.xlsx": workbook(
            [
                ["n", "m"],
                *([n, f"text {n}"] for n in row_numbers[:-1]),
                [row_numbers[-1], None, "late"],
            ]
        ),
        "d/glued.xlsx": workbook(
            [["n;m"], ["too;many;fields"], [None], *([f"{n};x"] for n in row_numbers)]
        ),
        "d/gaps.xlsx": build_workbook_from_xml(every_other_row),
        "d/unnumbered.xlsx": build_workbook_from_xml(
            "".join(
                f"<row><c><v>{n}</v></c><c><v>0</v></c></row>"
                for n in [0, *row_numbers]
            )
        ),
    }
    files_df = get_accepted_files(create_landed_files_df(spark, contents))
    block_counts = dict(
        read_workbook_blocks(files_df).groupBy("file_path").count().collect()
    )
    assert block_counts.pop("d/glued.xlsx") == 1 and min(block_counts.values()) > 1

    by_file = records.read_records(files_df).groupBy("file_path")
    counts_df = by_file.agg(
        F.count_distinct("row_no"), F.expr("count_if(get(values, 0) = row_no)")
    )
    last_even = row_numbers[-1] // 2 * 2
    expected = {path: (len(row_numbers), len(row_numbers)) for path in contents} | {
        "d/gaps.xlsx": (last_even, last_even // 2)
    }
    assert {row[0]: row[1:] for row in counts_df.collect()} == expected
    names_df = (
        records.read_header_names(files_df)
        .filter("file_path = 'd/proper.xlsx'")
        .select("bronze_name")
    )
    assert_same_rows(names_df, [("C_COL",), ("M",), ("N",)])


def test_embedded_delimiter_is_detected_from_first_value_when_header_has_none(spark):
    contents = {
        "d/a.xlsx": workbook([["name"], ['"x|y"'], ["too|long"], ["z"]]),
        "d/b.xlsx": workbook([["name"], ["x"], ["y,z"]]),
    }
    fields_df = records.read_embedded_fields(
        get_accepted_files(create_landed_files_df(spark, contents))
    )
    assert_same_rows(
        fields_df,
        [("d/a.xlsx", 1, 1, "name", "|", "x|y"), ("d/a.xlsx", 2, 1, "name", "|", "z")],
    )


def test_workbook_that_fails_to_open_falls_back_to_text(spark):
    cells_df = records.read_workbook_cells(
        get_accepted_files(
            create_landed_files_df(spark, {"d/a.xlsx": "PK\x03\x04;b\n1;2\n"})
        )
    )
    assert_same_rows(cells_df.select("column_no", "text_value"), [(1, "1"), (2, "2")])


@pytest.mark.parametrize("path", ["d/latin.csv", "d/cut.xlsx", "d/malformed.xlsx"])
def test_unreadable_file_raises_error_with_file_path(spark, path):
    content = {
        "d/latin.csv": b"a\nS\xe3o",
        "d/cut.xlsx": workbook([["a"], [1]])[:200],
        "d/malformed.xlsx": build_workbook_from_xml("<row></row><row><c></row>"),
    }[path]
    with pytest.raises(PySparkException, match=f"Cannot read {path}"):
        records.read_records(
            get_accepted_files(
                create_landed_files_df(spark, {"d/fine.csv": "a\n1", path: content})
            )
        ).collect()


def test_file_discovery_is_the_same_for_drop_folders_and_parquet_archive(
    spark, tmp_path
):
    contents = {
        "d1/a.b.CSV": b"x",
        "d1/text.xlsx": b"x,y",
        "d1/old/a.csv": b"x",
        "d1/_extra.csv": b"x",
        "d1/empty.csv": b"",
        "d1/.h.csv": b"x",
        "d 2/Real.xls": b"PK\x03\x04",
        "d 2/a.Csv": b"x",
        "loose.csv": b"x",
    }
    expected = [
        ("d1/a.b.CSV", 1, True, "A.B", "text"),
        ("d1/text.xlsx", 3, True, "TEXT", "text"),
        ("d1/old/a.csv", 1, False, None, None),
        ("d1/_extra.csv", 1, True, "_EXTRA", "text"),
        ("d1/empty.csv", 0, True, "EMPTY", "text"),
        ("d1/.h.csv", 1, False, None, None),
        ("d 2/Real.xls", 4, True, "REAL", "workbook"),
        ("d 2/a.Csv", 1, False, None, None),
        ("loose.csv", 1, False, None, None),
    ]
    create_landed_files_df(spark, contents).write.parquet(
        f"{tmp_path}/archive/landed_files.parquet"
    )
    for folder in (
        write_landing_files(tmp_path / "landing", contents),
        f"{tmp_path}/archive",
    ):
        assert_same_rows(queries.discover_landed_files(spark, folder), expected)


def test_only_workbooks_are_sent_to_python_workers(spark):
    files_df = get_accepted_files(
        create_landed_files_df(
            spark,
            {"d/a.csv": "x\n1", "d/b.xlsx": "x\n1", "d/c.xlsx": workbook([["x"], [1]])},
        )
    )
    assert_same_rows(
        read_workbook_blocks(files_df).select("file_path"), [("d/c.xlsx",)]
    )


def test_headers_are_read_without_parsing_data_rows(spark):
    # The last row is deliberately malformed, so parsing it would fail.
    rows = '<row><c r="A1"><v>1</v></c><c r="B1"><v>2</v></c></row><row><c r="B2" t="d"><v>no date</v></c></row>'
    names_df = records.read_header_names(
        get_accepted_files(
            create_landed_files_df(spark, {"d/a.xlsx": build_workbook_from_xml(rows)})
        )
    )
    assert_same_rows(names_df.select("header"), [("1",), ("2",)])
    assert "Exchange" not in get_final_plan(names_df)


def test_landing_zone_without_accepted_files_raises_no_input_error(spark):
    with pytest.raises(NoInputError):
        get_accepted_files(
            create_landed_files_df(spark, {"d/notes.txt": "x", "loose.csv": "x"})
        )


def test_malformed_response_fields_and_items_do_not_affect_valid_data(spark, tmp_path):
    wrong_types = {
        "cca3": " ab",
        "name": "flat",
        "capital": "one",
        "latlng": ["1.5", "east"],
        "area": "vast",
        "population": "7",
    }
    valid_record = {
        "cca3": "cd",
        "languages": {"z": "Zeta", "a": "Alfa"},
        "currencies": {},
        "timezones": ["UTC"],
    }
    (tmp_path / "all.json").write_text(
        json.dumps([wrong_types, 5, None, {"region": "no code"}, valid_record]),
        encoding="utf-8-sig",
    )
    countries_df = feed.parse_country_records(
        feed.read_feed_files(spark, str(tmp_path))
    )
    assert_same_rows(
        countries_df.select(
            "iso_code",
            "country_name",
            "capital",
            "area",
            "lat",
            "lon",
            "languages",
            "currencies",
            "population_api",
        ),
        [
            (" AB", None, None, None, 1.5, None, None, None, 7.0),
            ("CD", None, None, None, None, None, "Zeta,Alfa", "", None),
        ],
    )


def test_unusable_responses_are_reported_and_produce_no_records(spark):
    valid_body = '[{"cca3": "A"}]'
    responses = [
        (500, valid_body),
        (200, None),
        (200, valid_body[:-1]),
        (200, valid_body + " x"),
        (200, valid_body[1:-1]),
        (200, ""),
        (200, " [] "),
    ]
    rows = [
        (n, datetime(2021, 7, 1), *response) for n, response in enumerate(responses)
    ]
    payloads_df = create_literal_df(
        spark,
        rows,
        "payload_id long, fetched_at timestamp_ntz, http_status int, body string",
    )
    assert feed.parse_country_records(payloads_df).isEmpty()
    assert_same_rows(
        feed.find_unusable_payloads(payloads_df).drop("fetched_at"),
        [
            (0, 500, "error_status"),
            (1, 200, "no_body"),
            *((n, 200, "not_a_json_array") for n in range(2, 6)),
        ],
    )
