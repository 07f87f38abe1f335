"""The command line: refresh, revise or stream into a warehouse, check it, print its reports, or run one query."""

import argparse
import inspect
import logging
from collections.abc import Callable, Sequence
from importlib import import_module

from pyspark.sql import DataFrame, SparkSession

from epilake.dashboard import insights, overview, publishing, selectors, trends
from epilake.dashboard.model import GoldModel, StoredGold
from epilake.plans.appends import append_files
from epilake.plans.bronze import read_tables, to_storage_name
from epilake.plans.gold import gold_report, publish_views
from epilake.plans.refresh import (
    refresh_from_bronze,
    refresh_from_landing,
    refresh_from_loaded,
)
from epilake.plans.reports import row_counts
from epilake.plans.revisions import apply_revisions
from epilake.plans.silver import require_complete
from epilake.quality import checks
from epilake.quality.profile import write_profile
from epilake.session import build_session
from epilake.sources.feed import read_feed_files
from epilake.sources.landing import read_drops
from epilake.sources.tables import TableFolder
from epilake.storage.layers import Warehouse
from epilake.streaming import inboxes

QUERY_PACKAGES = (
    "sources",
    "plans",
    "dashboard",
    "quality",
    "analysis",
    "models",
    "streaming",
)

CHECKS = {
    "duplicate-keys": checks.DUPLICATE_KEYS_VIEW,
    "null-keys": checks.NULL_KEYS_VIEW,
}

STREAM_JOBS = {
    "files": inboxes.load_files,
    "revision-log": inboxes.log_revisions,
    "current-revisions": inboxes.track_revisions,
    "late-reports": inboxes.monitor_delays,
    "revise": inboxes.revise_fact,
    "region-totals": inboxes.total_regions,
}

REPORTS: dict[str, Callable[[GoldModel, argparse.Namespace], DataFrame]] = {
    "latest-date": lambda gold, _: selectors.latest_date(gold),
    "regions": lambda gold, _: selectors.regions(gold),
    "countries": lambda gold, _: selectors.countries(gold),
    "kpis": lambda gold, chosen: overview.format_kpi_cards(
        overview.kpis(gold, chosen.region)
    ),
    "snapshot": lambda gold, chosen: overview.snapshot_top(gold, chosen.region),
    "top-cases": lambda gold, chosen: overview.top_cases(gold, chosen.region),
    "top-mortality": lambda gold, chosen: overview.top_mortality(gold, chosen.region),
    "top-incidence": lambda gold, chosen: overview.top_incidence(gold, chosen.region),
    "trends": lambda gold, chosen: trends.compare_trends(
        gold, chosen.country or trends.default_names(gold)
    ),
    "wide-trends": lambda gold, chosen: trends.wide_trends(
        gold, chosen.country or trends.FEATURED_COUNTRIES
    ),
    "profile": lambda gold, chosen: overview.country_profiles(
        gold, *chosen.country[:1]
    ),
    "coverage": lambda gold, chosen: trends.coverage_curve(gold, *chosen.country[:1]),
    "americas-kpis": lambda gold, _: overview.format_kpi_cards(
        insights.cohort_kpis(gold, selectors.cohort(gold))
    ),
    "vaccination-vs-infection": lambda gold, _: insights.with_chart_titles(
        insights.vaccination_vs_infection(gold)
    ),
    "subregions": lambda gold, _: insights.subregion_summary(gold),
}


def discover_queries() -> dict[str, Callable[..., DataFrame]]:
    """The public functions of every package's ``queries`` module, by name."""
    modules = [
        import_module(f"epilake.{package}.queries") for package in QUERY_PACKAGES
    ]
    return {
        name: function
        for module in modules
        for name, function in vars(module).items()
        if inspect.isfunction(function)
        and function.__module__ == module.__name__
        and not name.startswith("_")
    }


def parse_arguments(argv: Sequence[str] | None = None) -> argparse.Namespace:
    """Read a command line. Its ``run`` is the function that carries it out, or ``None`` for ``list``."""
    parser = argparse.ArgumentParser(prog="epilake", description=__doc__)
    commands = parser.add_subparsers(required=True)

    def command(
        run: Callable[..., DataFrame], needs_warehouse: bool = True
    ) -> argparse.ArgumentParser:
        options = commands.add_parser(
            run.__name__, help=run.__doc__, description=run.__doc__
        )
        options.set_defaults(run=run)
        options.add_argument(
            "--warehouse",
            required=needs_warehouse,
            help="the folder that holds the layers",
        )
        options.add_argument(
            "--layers",
            nargs=3,
            default=(),
            metavar=("BRONZE", "SILVER", "GOLD"),
            help="their names",
        )
        options.add_argument(
            "--output",
            help="write the result to this new Parquet folder instead of printing it",
        )
        options.add_argument(
            "--show", type=int, default=100, help="how many rows to print"
        )
        return options

    options = command(refresh)
    options.add_argument(
        "--landing", help="a drop folder, or a glob of them such as 'landing/*'"
    )
    options.add_argument(
        "--feed", help="a folder of saved metadata responses; goes with --landing"
    )
    options.add_argument(
        "--bronze-dir", help="a folder of Parquet tables to use as bronze"
    )
    options.add_argument(
        "--resume",
        action="store_true",
        help="keep the silver tables that a stopped refresh finished",
    )

    command(revise).add_argument(
        "revisions", help="a Parquet file or folder of revision messages"
    )
    command(append).add_argument(
        "landing", help="the new drop folder, or a glob of them"
    )
    command(publish).add_argument(
        "--layer", help="the name of the layer to write; by default <gold>_dashboard"
    )

    options = command(stream)
    options.add_argument("name", choices=STREAM_JOBS)
    options.add_argument(
        "source",
        help="a folder in which Parquet files arrive; for 'files', a glob of drop folders",
    )

    options = command(report)
    options.add_argument("name", choices=REPORTS)
    options.add_argument(
        "--region",
        type=_region,
        help="one choice of the region filter; by default all of them",
    )
    options.add_argument(
        "--country",
        action="append",
        default=[],
        help="a country's name; trends take several",
    )

    command(check).add_argument("name", choices=CHECKS)
    command(profile).add_argument("landing", help="a drop folder, or a glob of them")

    options = command(query, needs_warehouse=False)
    options.add_argument(
        "name", choices=discover_queries(), metavar="name", help="see 'epilake list'"
    )
    options.add_argument("data_dir", help="a folder of source tables")

    commands.add_parser("list", help="List the queries.").set_defaults(run=None)

    chosen = parser.parse_args(argv)
    if chosen.run is refresh and bool(chosen.landing) != bool(chosen.feed):
        parser.error("--landing and --feed go together")
    if (
        chosen.run is refresh
        and chosen.landing
        and (chosen.bronze_dir or chosen.resume)
    ):
        parser.error(
            "--landing rebuilds bronze, so it excludes --bronze-dir and --resume"
        )
    return chosen


def refresh(spark: SparkSession, chosen: argparse.Namespace) -> DataFrame:
    """Rebuild all layers from landed files, or else silver and gold from bronze."""
    warehouse = _get_warehouse(spark, chosen)
    if chosen.landing:
        refresh_from_landing(
            read_drops(spark, chosen.landing),
            read_feed_files(spark, chosen.feed),
            warehouse,
        )
    elif chosen.bronze_dir:
        refresh_from_bronze(
            TableFolder(spark, chosen.bronze_dir),
            warehouse.silver,
            warehouse.gold,
            chosen.resume,
        )
    else:
        refresh_from_loaded(warehouse, chosen.resume)
    return gold_report(warehouse.gold)


def revise(spark: SparkSession, chosen: argparse.Namespace) -> DataFrame:
    """Apply late and corrected case rows to silver and gold without a full refresh."""
    warehouse = _get_warehouse(spark, chosen)
    apply_revisions(
        spark.read.parquet(chosen.revisions), warehouse.silver, warehouse.gold
    )
    publish_views(warehouse.silver, warehouse.gold)
    return gold_report(warehouse.gold)


def append(spark: SparkSession, chosen: argparse.Namespace) -> DataFrame:
    """Add newly landed files to silver and gold without a full refresh."""
    warehouse = _get_warehouse(spark, chosen)
    require_complete(warehouse.silver)
    append_files(read_drops(spark, chosen.landing), warehouse.silver, warehouse.gold)
    publish_views(warehouse.silver, warehouse.gold)
    return gold_report(warehouse.gold)


def publish(spark: SparkSession, chosen: argparse.Namespace) -> DataFrame:
    """Write all the dashboard's tables from the stored gold layer."""
    warehouse = _get_warehouse(spark, chosen)
    publish_views(warehouse.silver, warehouse.gold)
    output = publishing.dashboard_layer(warehouse.gold, chosen.layer)
    return row_counts(publishing.publish_tables(warehouse.gold, output))


def stream(spark: SparkSession, chosen: argparse.Namespace) -> DataFrame:
    """Let a streaming job take in what has arrived since it last ran."""
    return STREAM_JOBS[chosen.name](spark, chosen.source, _get_warehouse(spark, chosen))


def report(spark: SparkSession, chosen: argparse.Namespace) -> DataFrame:
    """Compute one of the dashboard's tables from the stored gold layer."""
    warehouse = _get_warehouse(spark, chosen)
    publish_views(warehouse.silver, warehouse.gold)
    return REPORTS[chosen.name](StoredGold(warehouse.gold), chosen)


def check(spark: SparkSession, chosen: argparse.Namespace) -> DataFrame:
    """Publish the quality views over the stored panels, and read one."""
    warehouse = _get_warehouse(spark, chosen)
    checks.publish_quality_views(warehouse.bronze, warehouse.silver)
    return warehouse.silver.read(CHECKS[chosen.name])


def profile(spark: SparkSession, chosen: argparse.Namespace) -> DataFrame:
    """Profile landed files without loading them, and store the profile in the bronze layer."""
    tables = read_tables(read_drops(spark, chosen.landing))
    return write_profile(
        {to_storage_name(name): rows for name, rows in tables.items()},
        _get_warehouse(spark, chosen).bronze,
    )


def query(spark: SparkSession, chosen: argparse.Namespace) -> DataFrame:
    """Run one query over a folder of source tables."""
    function = discover_queries()[chosen.name]
    if chosen.warehouse and "warehouse" in inspect.signature(function).parameters:
        return function(spark, chosen.data_dir, _get_warehouse(spark, chosen))
    return function(spark, chosen.data_dir)


def main(argv: Sequence[str] | None = None) -> None:
    """Carry out a command line."""
    chosen = parse_arguments(argv)
    if chosen.run is None:
        for name, function in discover_queries().items():
            print(f"{name:34}{function.__doc__}")
        return
    logging.basicConfig(format="%(asctime)s %(levelname)s %(message)s")
    logging.getLogger("epilake").setLevel(logging.INFO)
    result = chosen.run(build_session(), chosen)
    if chosen.output:
        result.write.parquet(chosen.output)
    else:
        result.show(chosen.show, truncate=60)


def _region(text: str) -> str:
    return text if text == selectors.ALL_REGIONS else text.upper()


def _get_warehouse(spark: SparkSession, chosen: argparse.Namespace) -> Warehouse:
    return Warehouse.at(spark, chosen.warehouse, *chosen.layers)
