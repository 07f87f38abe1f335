"""End-to-end CLI tests, from synthetic input files on disk to a printed report."""

import json
from datetime import datetime

import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from epilake import cli
from epilake.storage.scratch import unique_name
from tests.files import write_landing_files, workbook


@pytest.fixture(autouse=True)
def shared_session(spark, monkeypatch):
    monkeypatch.setattr(cli, "build_session", lambda: spark)


@pytest.fixture
def place(tmp_path) -> list[str]:
    """Return CLI options for a warehouse loaded from one drop, with a revision of its only day pending in an inbox."""
    for folder in ("landing/drop", "feed", "inbox"):
        (tmp_path / folder).mkdir(parents=True)
    cases = [
        ["ISO Code", "Location", "Date", "New Cases"],
        ["cub", "Cuba", datetime(2021, 7, 1), 30],
    ]
    (tmp_path / "landing/drop/cases_dataset.xlsx").write_bytes(workbook(cases))
    (tmp_path / "landing/drop/country_dataset.csv").write_text(
        "iso_code;population\nCUB;1000\n"
    )
    for panel in ("tests", "hospital", "vaccination"):
        (tmp_path / f"landing/drop/{panel}_dataset.csv").write_text(
            "iso_code,date\nCUB,\n"
        )
    (tmp_path / "feed/all.json").write_text(
        json.dumps([{"cca3": "CUB", "region": "Americas"}])
    )
    revision = {
        "revision_id": 1,
        "received_at": datetime(2021, 7, 9),
        "iso_code": "CUB",
        "location": "Cuba",
        "date": "2021-07-01",
        "new_cases": 1234.0,
    }
    pq.write_table(
        pa.Table.from_pylist([revision]), tmp_path / "inbox/revisions.parquet"
    )

    options = [
        "--warehouse",
        str(tmp_path / "my lake"),
        "--layers",
        *map(unique_name, ("bronze", "silver", "gold")),
    ]
    cli.main(
        [
            "refresh",
            "--landing",
            f"{tmp_path}/landing/*",
            "--feed",
            f"{tmp_path}/feed",
            *options,
        ]
    )
    return options


def test_refresh_revise_and_report(tmp_path, place, capsys):
    cli.main(
        [
            "report",
            "top-incidence",
            "--region",
            "Americas",
            "--output",
            f"{tmp_path}/top",
            *place,
        ]
    )
    assert pq.read_table(tmp_path / "top")["cases_per_100k_total"].to_pylist() == [
        3000.0
    ]

    cli.main(["check", "null-keys", "--output", f"{tmp_path}/nulls", *place])
    assert sorted(pq.read_table(tmp_path / "nulls")["null_keys"].to_pylist()) == [
        0,
        1,
        1,
        1,
    ]

    cli.main(["revise", f"{tmp_path}/inbox/revisions.parquet", *place])
    for report in cli.REPORTS:
        cli.main(["report", report, "--country", "Cuba", *place])
    assert "1.234" in capsys.readouterr().out

    cli.main(["refresh", *place])
    cli.main(["report", "kpis", *place])
    assert "1.234" not in capsys.readouterr().out


def test_each_stream_processes_available_input(tmp_path, place, capsys):
    def run_stream(name: str, source: str, column: str) -> list:
        cli.main(
            [
                "stream",
                name,
                f"{tmp_path}/{source}",
                "--output",
                f"{tmp_path}/{name}",
                *place,
            ]
        )
        return pq.read_table(tmp_path / name)[column].to_pylist()

    write_landing_files(
        tmp_path,
        {
            "landing/later/cases_dataset.csv": "iso_code,date,new_cases\nCUB,2021-07-02,7\nCUB,2021-07-03,8"
        },
    )
    assert run_stream("files", "landing/*", "n_rows") == [2]
    assert run_stream("revision-log", "inbox", "revision_id") == [1]
    assert run_stream("current-revisions", "inbox", "new_cases") == [1234]
    assert run_stream("late-reports", "inbox", "max_delay_days") == [8]
    assert run_stream("region-totals", "inbox", "region") == ["AMERICAS"]
    assert "gold_fact_daily" in run_stream("revise", "inbox", "object_name")
    cli.main(["report", "kpis", *place])
    assert "1.234" in capsys.readouterr().out

    cli.main(["refresh", *place])
    cli.main(
        [
            "report",
            "trends",
            "--country",
            "Cuba",
            "--output",
            f"{tmp_path}/trend",
            *place,
        ]
    )
    assert pq.read_table(tmp_path / "trend")["new_cases_7d"].to_pylist() == [30, 37, 45]


def test_published_dashboard_includes_appended_drop_and_revision(
    spark, tmp_path, place
):
    cases_csv = "iso_code,location,date,new_cases\nCUB,Cuba,2021-07-02,6"
    country_csv = "iso_code,population,hdi\nCUB,500,"
    drop_dir = write_landing_files(
        tmp_path / "new",
        {"cases_dataset.csv": cases_csv, "country_dataset.csv": country_csv},
    )
    for command in (["append", drop_dir], ["revise", f"{tmp_path}/inbox"], ["publish"]):
        cli.main([*command, *place])
    assert (
        spark.table(f"{place[-1]}_dashboard.top_incidence").first().cases_per_100k_total
        == (1234 + 6) * 200
    )


def test_profiles_landing_files(tmp_path, capsys):
    (tmp_path / "Sites 1.csv").write_text("Beds Free\n1\n4\n")
    cli.main(
        [
            "profile",
            str(tmp_path),
            "--warehouse",
            f"{tmp_path}_lake",
            "--layers",
            "profiled",
            "unused",
            "unused",
        ]
    )
    stdout = capsys.readouterr().out
    assert "BEDS_FREE" in stdout and "1.75" in stdout


def test_queries_are_listed_and_run_by_name(small_dir, capsys):
    cli.main(["list"])
    assert "top_incidence" in capsys.readouterr().out
    cli.main(["query", "latest_report_date", small_dir])
    assert "max_dt" in capsys.readouterr().out


def test_landing_option_requires_feed_option():
    with pytest.raises(SystemExit):
        cli.parse_arguments(["refresh", "--landing", "drops/*", "--warehouse", "lake"])
