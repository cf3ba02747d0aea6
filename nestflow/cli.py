"""Load nested JSON into serving stores, and run plans and SQL over a data folder."""

import argparse
import inspect
import json
import logging
from collections.abc import Callable, Mapping, Sequence
from dataclasses import asdict
from typing import Any

from pyspark.sql import DataFrame, SparkSession

from nestflow.catalog import ensure_table
from nestflow.database import get_external_database
from nestflow.jobs.ingest import ingest_csv, ingest_ndjson
from nestflow.jobs.serving import catalog_stores, load_responses, sql_stores
from nestflow.plans.index import all_plans
from nestflow.schemas import SERVING_ROW_SCHEMA, TABLE_SCHEMAS
from nestflow.session import build_session
from nestflow.sinks.destinations import Destination, Uploads
from nestflow.sinks.fan_out import FanOutError
from nestflow.sinks.upload import BATCH_CONFIG, IngestEndpoint
from nestflow.sources.dataset import read_table, table_path
from nestflow.sources.rest import fetch, build_requests
from nestflow.storage import locate
from nestflow.transport import Transport, network_transport

# Exit codes: the job must be rerun, or it completed but rejected some input.
EXIT_STORE_FAILED = 1
EXIT_INPUT_REJECTED = 3

_INGESTERS = {"csv": ingest_csv, "ndjson": ingest_ndjson}


class UsageError(ValueError):
    """Raised when the command-line arguments are invalid."""


def _assignment(text: str) -> tuple[str, str]:
    key, separator, value = text.partition("=")
    if not separator:
        raise argparse.ArgumentTypeError(f"expected NAME=VALUE, not {text!r}")
    return key, value


def _convert_plan_arguments(
    plan: Callable[..., DataFrame], raw_args: Mapping[str, str]
) -> dict[str, Any]:
    """Convert string arguments to the annotated types of the plan's optional parameters."""
    optional_params = list(inspect.signature(plan).parameters.values())[2:]
    parsers = {
        p.name: getattr(p.annotation, "fromisoformat", p.annotation)
        for p in optional_params
    }
    try:
        return {name: parsers[name](text) for name, text in raw_args.items()}
    except (KeyError, ValueError) as error:
        supported_params = ", ".join(map(str, optional_params)) or "no parameters"
        raise UsageError(
            f"{plan.__name__} takes {supported_params} ({error})"
        ) from error


def _create_session(options: argparse.Namespace) -> SparkSession:
    return build_session(options.master, dict(options.conf))


def _output_result(result_df: DataFrame, options: argparse.Namespace) -> int:
    if options.output:
        result_df.write.parquet(options.output)
    else:
        result_df.show(options.show, truncate=False)
    return 0


def _list_plans(options: argparse.Namespace) -> int:
    summaries = {
        name: inspect.getdoc(plan).splitlines()[0] for name, plan in all_plans().items()
    }
    print(
        "".join(f"{name:34}{summary}\n" for name, summary in summaries.items()), end=""
    )
    return 0


def _run_plan(options: argparse.Namespace) -> int:
    plan = all_plans()[options.plan]
    plan_kwargs = _convert_plan_arguments(plan, dict(options.set))
    return _output_result(
        plan(_create_session(options), options.data_dir, **plan_kwargs), options
    )


def _run_sql(options: argparse.Namespace) -> int:
    spark = _create_session(options)
    for name in TABLE_SCHEMAS if options.data_dir else ():
        if locate(spark, table_path(options.data_dir, name)).exists():
            read_table(spark, options.data_dir, name).createOrReplaceTempView(name)
    return _output_result(spark.sql(options.statement, dict(options.set)), options)


def _build_destinations(
    options: argparse.Namespace, spark: SparkSession
) -> dict[str, Destination]:
    stores = catalog_stores(options.database) if options.database else {}
    if options.upload_url:
        config = BATCH_CONFIG | dict(options.upload_config)
        endpoint = IngestEndpoint(
            options.upload_url,
            options.upload_table,
            options.transport,
            batch_config=config,
        )
        stores["upload"] = Uploads(endpoint, sender=options.run_folder)
    if options.sql_table:
        rejects_path = f"{options.run_folder}/overlong"
        layout = (options.sql_layout, options.sql_buckets)
        stores |= sql_stores(
            get_external_database(spark), options.sql_table, rejects_path, *layout
        )
    return stores


def _load(options: argparse.Namespace) -> int:
    if not (options.database or options.upload_url or options.sql_table):
        raise UsageError(
            "name at least one of --database, --upload-url and --sql-table"
        )
    spark = _create_session(options)
    responses = fetch(build_requests(spark, options.urls), options.transport)
    try:
        report = load_responses(
            responses, _build_destinations(options, spark), options.run_folder
        )
    except FanOutError as error:
        print(json.dumps({"outcomes": error.outcomes}))
        return EXIT_STORE_FAILED
    print(json.dumps(asdict(report)))
    return EXIT_INPUT_REJECTED if report.refused_responses else 0


def _ingest(options: argparse.Namespace) -> int:
    spark = _create_session(options)
    if not spark.catalog.tableExists(options.table):
        ensure_table(
            spark, options.table, SERVING_ROW_SCHEMA, location=options.location
        )
    report = _INGESTERS[options.format](
        spark, options.source, options.table, options.rejects
    )
    print(json.dumps(report._asdict()))
    return EXIT_INPUT_REJECTED if report.rejected else 0


def _build_parser() -> argparse.ArgumentParser:
    key_value_kwargs = {
        "type": _assignment,
        "action": "append",
        "default": [],
        "metavar": "NAME=VALUE",
    }
    session = argparse.ArgumentParser(add_help=False)
    session.add_argument(
        "--master", help="the Spark master, unless spark-submit names it"
    )
    session.add_argument("--conf", help="a Spark setting", **key_value_kwargs)
    query = argparse.ArgumentParser(add_help=False, parents=[session])
    query.add_argument("--set", help="a parameter", **key_value_kwargs)
    query.add_argument("--output", help="write the result to this new Parquet folder")
    query.add_argument(
        "--show", type=int, default=20, help="or else print this many rows"
    )

    parser = argparse.ArgumentParser(prog="nestflow", description=__doc__)
    commands = parser.add_subparsers(required=True, metavar="COMMAND")
    commands.add_parser("plans", help="list the plans").set_defaults(
        command=_list_plans
    )

    run = commands.add_parser(
        "run", parents=[query], help="run a plan over a data folder"
    )
    run.add_argument("plan", choices=all_plans(), metavar="PLAN")
    run.add_argument("data_dir", metavar="DATA_DIR")
    run.set_defaults(command=_run_plan)

    sql = commands.add_parser(
        "sql", parents=[query], help="run SQL with :name parameters"
    )
    sql.add_argument("statement")
    sql.add_argument("--data-dir", help="also offer the tables of this data folder")
    sql.set_defaults(command=_run_sql)

    load = commands.add_parser(
        "load", parents=[session], help="fetch, flatten and load documents"
    )
    load.add_argument("urls", nargs="+", metavar="URL")
    load.add_argument(
        "--run-folder", required=True, help="new for a load, the same to resume it"
    )
    load.add_argument("--database", help="load tables in this catalog database")
    load.add_argument("--upload-url", help="upload NDJSON to this ingest endpoint")
    load.add_argument(
        "--upload-table", default="aglomeracoes", help="the endpoint's table"
    )
    load.add_argument(
        "--upload-config", help="a batch setting of the endpoint", **key_value_kwargs
    )
    load.add_argument(
        "--sql-table", help="load DATABASE.TABLE at spark.nestflow.jdbc.url"
    )
    load.add_argument(
        "--sql-buckets", type=int, default=1, help="its buckets, if it has any"
    )
    load.add_argument(
        "--sql-layout", default="", help="clauses that end its CREATE statement"
    )
    load.set_defaults(command=_load)

    ingest = commands.add_parser(
        "ingest", parents=[session], help="append files to a table"
    )
    ingest.add_argument("format", choices=_INGESTERS)
    ingest.add_argument("source", help="a folder of files")
    ingest.add_argument(
        "table", help="a catalog table, created as a serving table if absent"
    )
    ingest.add_argument("--location", help="the folder of a table that is created")
    ingest.add_argument("--rejects", required=True, help="the folder for bad lines")
    ingest.set_defaults(command=_ingest)
    return parser


def main(
    argv: Sequence[str] | None = None, transport: Transport = network_transport
) -> int:
    """Run a CLI command and return its exit code."""
    logging.basicConfig(format="%(asctime)s %(levelname)s %(name)s: %(message)s")
    logging.getLogger("nestflow").setLevel(logging.INFO)
    parser = _build_parser()
    options = parser.parse_args(argv, argparse.Namespace(transport=transport))
    try:
        return options.command(options)
    except UsageError as error:
        parser.error(str(error))
