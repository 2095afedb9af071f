"""Command-line interface. Accepts any path Spark supports, including `s3a://` and `hdfs://`."""

from __future__ import annotations

import logging
from argparse import ArgumentParser, Namespace
from collections.abc import Callable, Sequence
from datetime import datetime, timedelta

from pyspark.sql import DataFrame, SparkSession

import tallyhouse
from tallyhouse import catalog
from tallyhouse.datasets import DATASETS
from tallyhouse.models.warehouse import Warehouse
from tallyhouse.plans import build, hourly, merging, publishing
from tallyhouse.plans.drift import audit_drift
from tallyhouse.plans.loading import Loader, get_manifest_keys
from tallyhouse.session import create_session
from tallyhouse.sources.files import Folder
from tallyhouse.sources.landing import Landing
from tallyhouse.sources.snapshot import Snapshot
from tallyhouse.streaming.ingest import RawIngest

Command = Callable[[SparkSession, Namespace], DataFrame | None]

_PATH_OPTIONS = {
    "data": "a data folder of raw_<dataset>.parquet and landing_<dataset>.parquet tables",
    "landing": "the folder of batch files",
    "warehouse": "the folder of the warehouse's tables",
    "tables": "the folder of the keyed tables",
}


def main(argv: Sequence[str] | None = None) -> None:
    options = _build_parser().parse_args(argv)
    if options.command is None:
        _list_queries()
        return
    logging.basicConfig(format="%(asctime)s %(levelname)s %(message)s")
    logging.getLogger("tallyhouse").setLevel(logging.INFO)
    spark = create_session(
        options.master, dict(setting.split("=", 1) for setting in options.conf)
    )
    result = options.command(spark, options)
    if result is not None and options.output:
        result.write.parquet(options.output)
    elif result is not None:
        result.show(options.rows, truncate=40)


def _publish(spark: SparkSession, options: Namespace) -> DataFrame:
    """publish a data folder's pending batches to the landing zone"""
    landing = publishing.publish(
        Snapshot(spark, options.data), Folder(spark, options.landing)
    )
    return publishing.summarize_landing(landing)


def _adopt(spark: SparkSession, options: Namespace) -> None:
    """bootstrap a warehouse from raw logs that were loaded elsewhere"""
    hourly.bootstrap_history(
        Snapshot(spark, options.data), _get_warehouse(spark, options)
    )


def _build(spark: SparkSession, options: Namespace) -> DataFrame:
    """rebuild all models from the raw logs"""
    warehouse = _get_warehouse(spark, options)
    raw = Snapshot(spark, options.raw or warehouse.raw_folder.path)
    return build.summarize_tables(build.full_refresh(raw, warehouse))


def _load(spark: SparkSession, options: Namespace) -> None:
    """append all new batch files to the raw tables, quarantining invalid ones"""
    loader = Loader(_get_landing(spark, options), _get_warehouse(spark, options))
    for dataset in DATASETS:
        loader.load_valid(dataset)


def _hourly(spark: SparkSession, options: Namespace) -> DataFrame:
    """load new batch files, refresh the incremental models and rebuild the marts"""
    landing = _get_landing(spark, options)
    warehouse = _get_warehouse(spark, options)
    if options.manifest:
        keys = get_manifest_keys(spark.read.parquet(options.manifest))
    else:
        keys = options.key or {
            batch.key for dataset in DATASETS for batch in landing.batches(dataset)
        }
    return build.summarize_tables(
        hourly.run_hourly(landing, warehouse, keys, inclusive=options.inclusive)
    )


def _refresh(spark: SparkSession, options: Namespace) -> DataFrame:
    """refresh the incremental models and rebuild the marts, without loading"""
    return build.summarize_tables(hourly.refresh_models(_get_warehouse(spark, options)))


def _restate(spark: SparkSession, options: Namespace) -> DataFrame:
    """backfill late-arriving rows and corrections that hourly runs skipped"""
    return build.summarize_tables(
        hourly.run_restatement(_get_warehouse(spark, options), options.since)
    )


def _audit(spark: SparkSession, options: Namespace) -> DataFrame:
    """show the rows in which the incremental models differ from a full refresh"""
    return audit_drift(_get_warehouse(spark, options))


def _obsolete(spark: SparkSession, options: Namespace) -> None:
    """list the superseded folders of the upserted tables, for a retention policy to expire"""
    for path in _get_warehouse(spark, options).obsolete_folders():
        print(path)


def _merge(spark: SparkSession, options: Namespace) -> None:
    """merge each dataset's latest batch file into a table keyed by id"""
    merging.merge_latest_batches(
        _get_landing(spark, options), Folder(spark, options.tables)
    )


def _watch(spark: SparkSession, options: Namespace) -> None:
    """stream new batch files into the raw and staging tables"""
    landing = _get_landing(spark, options)
    warehouse = _get_warehouse(spark, options)
    trigger_interval = timedelta(seconds=options.every) if options.every else None
    streams = {
        dataset: landing.stream(dataset, options.files_per_trigger)
        for dataset in DATASETS
    }
    active_queries = [
        RawIngest(warehouse, dataset).start(stream, trigger_interval)
        for dataset, stream in streams.items()
    ]
    if trigger_interval:
        spark.streams.awaitAnyTermination()
    for query in active_queries:
        query.awaitTermination()


def _register(spark: SparkSession, options: Namespace) -> None:
    """register the marts in the Spark catalog for dashboard tools"""
    _get_warehouse(spark, options).register_marts()


def _sql(spark: SparkSession, options: Namespace) -> DataFrame:
    """run Spark SQL over the models of a warehouse"""
    _get_warehouse(spark, options).register_views()
    return spark.sql(options.statement)


def _query(spark: SparkSession, options: Namespace) -> DataFrame:
    """run a query on a data folder"""
    return catalog.get_all_queries()[options.name](spark, options.data)


def _list_queries() -> None:
    for area in catalog.AREAS:
        print(area)
        for name, query in catalog.get_area_queries(area).items():
            print(f"  {name}: {query.__doc__.splitlines()[0]}")


def _get_landing(spark: SparkSession, options: Namespace) -> Landing:
    return Landing(Folder(spark, options.landing))


def _get_warehouse(spark: SparkSession, options: Namespace) -> Warehouse:
    return Warehouse(Folder(spark, options.warehouse))


def _build_parser() -> ArgumentParser:
    common = ArgumentParser(add_help=False)
    common.add_argument(
        "--master", help="where Spark runs; by default as it is configured"
    )
    common.add_argument("--conf", action="append", default=[], metavar="KEY=VALUE")
    common.add_argument(
        "--output", help="write the result to this new folder and show nothing"
    )
    common.add_argument("--rows", type=int, default=20, help="how many rows to show")

    parser = ArgumentParser(prog="tallyhouse", description=tallyhouse.__doc__)
    subparsers = parser.add_subparsers(required=True, metavar="command")
    subparsers.add_parser("list", help="list the queries").set_defaults(command=None)

    def add_command(name: str, command: Command, *path_args: str) -> ArgumentParser:
        subparser = subparsers.add_parser(name, parents=[common], help=command.__doc__)
        subparser.set_defaults(command=command)
        for path_arg in path_args:
            subparser.add_argument(path_arg, help=_PATH_OPTIONS[path_arg])
        return subparser

    add_command("publish", _publish, "data", "landing")
    add_command("adopt", _adopt, "data", "warehouse")
    add_command("load", _load, "landing", "warehouse")
    add_command("merge", _merge, "landing", "tables")
    add_command("build", _build, "warehouse").add_argument(
        "--raw",
        help="a data folder to build from, instead of the warehouse's own raw tables",
    )
    hourly_parser = add_command("hourly", _hourly, "landing", "warehouse")
    key_source_group = hourly_parser.add_mutually_exclusive_group()
    key_source_group.add_argument(
        "--manifest", help="load only the object_keys of this Parquet table"
    )
    key_source_group.add_argument(
        "--key", action="append", help="load only this key; may be repeated"
    )
    hourly_parser.add_argument(
        "--inclusive",
        action="store_true",
        help="process the newest stamp and date again",
    )
    add_command("refresh", _refresh, "warehouse")
    add_command("restate", _restate, "warehouse").add_argument(
        "--since",
        type=datetime.fromisoformat,
        help="leave loads with an older stamp for later",
    )
    add_command("audit", _audit, "warehouse")
    add_command("obsolete", _obsolete, "warehouse")
    watch_parser = add_command("watch", _watch, "landing", "warehouse")
    watch_parser.add_argument(
        "--every",
        type=float,
        metavar="SECONDS",
        help="keep running, and look for files so often",
    )
    watch_parser.add_argument(
        "--files-per-trigger",
        type=int,
        metavar="N",
        help="the most files in one micro-batch",
    )
    add_command("register", _register, "warehouse")
    add_command("sql", _sql, "warehouse").add_argument("statement")
    add_command("query", _query, "data").add_argument(
        "name",
        choices=catalog.get_all_queries(),
        metavar="name",
        help="as shown by the list command",
    )
    return parser
