"""Run the lake's jobs and the ready-made queries from a shell or a scheduler."""

import argparse
import inspect
import json
import logging
import os
import sys
from collections.abc import Callable, Sequence
from datetime import UTC, date, datetime

from pyspark.sql import DataFrame

from tillhouse.errors import Irreversible, LoadRejected, PublishError
from tillhouse.plans import (
    bronze,
    daily,
    erasure,
    facts,
    maintenance,
    publish,
    summaries,
)
from tillhouse.plans.retries import RETRY_SECONDS, with_one_retry
from tillhouse.registry import all_queries
from tillhouse.runtime import build_session
from tillhouse.sources.lake import Lake
from tillhouse.sources.warehouse import Warehouse

# Credentials come from the environment, so that they show in no process list or job log.
CREDENTIAL_ENV_VARS = {
    "user": "TILLHOUSE_WAREHOUSE_USER",
    "password": "TILLHOUSE_WAREHOUSE_PASSWORD",
}

Options = argparse.Namespace


def _build_lake(options: Options) -> Lake:
    return Lake(build_session(master=options.master), options.root, options.name)


def _build_warehouse(options: Options) -> Warehouse | None:
    if not options.warehouse:
        return None
    properties = {
        key: os.environ[name]
        for key, name in CREDENTIAL_ENV_VARS.items()
        if name in os.environ
    }
    return Warehouse(
        options.warehouse,
        properties,
        options.warehouse_schema,
        driver_class=options.jdbc_driver,
    )


def _write_or_show(rows: DataFrame, options: Options) -> None:
    if options.output:
        rows.write.parquet(options.output)
    else:
        rows.show(options.show, truncate=False)


def _run(options: Options) -> None:
    """Take one day's file through to the summaries, and to the warehouse if one is given."""
    entry = daily.run_daily(
        _build_lake(options),
        options.date,
        options.file,
        warehouse=_build_warehouse(options),
        run_id=options.run_id,
        retry_seconds=options.retry_seconds,
    )
    print(json.dumps(entry))


def _publish(options: Options) -> None:
    """Copy the gold tables to the warehouse."""
    lake = _build_lake(options)
    warehouse = _build_warehouse(options)
    with_one_retry(
        "publish", lambda: publish.publish(lake, warehouse), options.retry_seconds
    )


def _log(options: Options) -> None:
    """Show the outcome of every run."""
    _write_or_show(daily.run_log(_build_lake(options)), options)


def _undo(options: Options) -> None:
    """Withdraw the newest load and rebuild the summaries."""
    lake = _build_lake(options)
    withdrawn = facts.roll_back_last_load(lake.facts)
    if withdrawn:
        summaries.refresh_summaries(lake)
    print(withdrawn or "There is no load to withdraw.")


def _archive(options: Options) -> None:
    """Keep every landing file's lines in the bronze archive."""
    bronze.archive_files(_build_lake(options))


def _tidy(options: Options) -> None:
    """Move misfiled facts to their month, and join small files."""
    table = _build_lake(options).facts
    print(f"Refiled the rows of {maintenance.repair_partitions(table)} files.")
    print(f"Joined {maintenance.compact(table)} small files.")


def _deduplicate(options: Options) -> None:
    """Archive repeated sales and rebuild the summaries."""
    lake = _build_lake(options)
    maintenance.remove_duplicates(lake.facts, maintenance.duplicates_table(lake))
    summaries.refresh_summaries(lake)


def _erase(options: Options) -> None:
    """Erase the ids of inactive customers, and name the folders of old files that hold them."""
    folders = erasure.erase_inactive_customers(
        _build_lake(options), options.max_idle_days
    )
    if folders:
        print(
            "Erased ids remain in these folders until you remove them:",
            *folders,
            sep="\n",
        )


def _sql(options: Options) -> None:
    """Answer SQL over the lake's tables, such as sales_gold.tb_fact_sales."""
    lake = _build_lake(options)
    lake.register_tables()
    _write_or_show(lake.spark.sql(options.statement), options)


def _query(options: Options) -> None:
    """Run a ready-made query over an extract."""
    query = all_queries()[options.query]
    _write_or_show(
        query(build_session(master=options.master), options.extract), options
    )


def _list(options: Options) -> None:
    """List the ready-made queries."""
    print(
        "\n".join(
            f"{name:35}{inspect.getdoc(query)}" for name, query in all_queries().items()
        )
    )


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(prog="tillhouse", description=__doc__)
    parser.add_argument(
        "--master", help="Spark master, unless spark-submit has set one"
    )
    commands = parser.add_subparsers(required=True, metavar="command")

    def command(
        action: Callable[[Options], None], on_lake: bool = True
    ) -> argparse.ArgumentParser:
        added = commands.add_parser(action.__name__.lstrip("_"), help=action.__doc__)
        added.set_defaults(action=action)
        if on_lake:
            added.add_argument("root", help="the lake's address")
            added.add_argument(
                "--name", default="sales", help="prefix of the lake's namespaces"
            )
        return added

    run, publishing, log, sql = map(command, (_run, _publish, _log, _sql))
    for action in (_undo, _archive, _tidy, _deduplicate):
        command(action)
    command(_erase).add_argument(
        "--max-idle-days", type=int, default=erasure.MAX_IDLE_DAYS
    )
    query = command(_query, on_lake=False)
    command(_list, on_lake=False)

    run.add_argument(
        "--date", type=date.fromisoformat, default=datetime.now(UTC).date()
    )
    run.add_argument("--file", help="load this landing file instead of the day's")
    run.add_argument("--run-id", help="name the run; the same name again resumes it")
    for added in (run, publishing):
        added.add_argument("--retry-seconds", type=float, default=RETRY_SECONDS)
        added.add_argument(
            "--warehouse", metavar="JDBC_URL", required=added is publishing
        )
        added.add_argument("--warehouse-schema")
        added.add_argument(
            "--jdbc-driver", metavar="CLASS", help="such as org.postgresql.Driver"
        )
    sql.add_argument("statement")
    query.add_argument("query", choices=all_queries(), metavar="query")
    query.add_argument("extract", help="folder of <table>.parquet")
    for added in (log, sql, query):
        added.add_argument(
            "--output", help="write the result to this new Parquet folder"
        )
        added.add_argument(
            "--show", type=int, default=20, help="rows to print otherwise"
        )
    return parser


def main(arguments: Sequence[str] | None = None) -> int:
    """Run one command; the exit status is 1 if it was refused or a table was not published."""
    logging.basicConfig(format="%(levelname)s %(message)s")
    options = _build_parser().parse_args(arguments)
    try:
        options.action(options)
    except (Irreversible, LoadRejected, PublishError) as error:
        print(error, file=sys.stderr)
        return 1
    return 0
