"""Run rowcast's jobs, queries and streams from the command line."""

import argparse
import importlib
import inspect
import logging
import pkgutil
from collections.abc import Callable, Sequence
from contextlib import nullcontext
from dataclasses import replace
from functools import partial
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession

from rowcast import plans
from rowcast.models.fitted import load_model
from rowcast.models.trees import load_trees
from rowcast.plans.gym.repetitions import fit_repetitions, predict_repetitions
from rowcast.plans.houses.pricing import fit_prices
from rowcast.plans.houses.saved_models import value_sales
from rowcast.plans.houses.screening import screen_sales
from rowcast.plans.subscribers.inactivity import METRICS, fit_inactivity
from rowcast.plans.subscribers.saved_models import forecast_views, rate_risks
from rowcast.plans.subscribers.usage import fit_usage
from rowcast.plans.trials import examples as trials
from rowcast.plans.trials.conversion import fit_conversion, read_country_groups
from rowcast.plans.trials.saved_models import score_trials
from rowcast.reports import JobResult, Report, log
from rowcast.session import scratch_space
from rowcast.sources.csv_files import load_csv
from rowcast.sources.raw_files import read_lines
from rowcast.sources.tables import read_table, table_path
from rowcast.streaming import jobs as streams


class Job(NamedTuple):
    """A job definition: its input table and the functions to run it, load its model and score."""

    table: str
    run: Callable[..., JobResult]
    score: Callable[..., DataFrame] | None = None
    load: Callable[[SparkSession, str], object] = load_model


JOBS = {
    "screening": Job("house_sales", screen_sales),
    "repetitions": Job("gym_competitors", fit_repetitions, predict_repetitions),
    "prices": Job("house_sales", fit_prices, value_sales),
    "usage": Job("chapter_views", fit_usage, forecast_views),
    "inactivity": Job("chapter_views", fit_inactivity, rate_risks),
    "conversion": Job(
        trials.TABLE,
        fit_conversion,
        score_trials,
        partial(load_trees, features=trials.FEATURES),
    ),
}
STREAMING_JOBS = {
    "trial-ingest": streams.TrialIngest,
    "latest-risk": streams.LatestRisk,
    "daily-accuracy": streams.DailyAccuracy,
    "house-screening": streams.HouseScreening,
    "usage-refit": streams.UsageRefit,
}


def find_queries() -> dict[str, Callable[[SparkSession, str], DataFrame]]:
    """Discover public plan and streaming functions that take ``spark`` first, excluding readers."""
    module_names = [
        info.name for info in pkgutil.walk_packages(plans.__path__, "rowcast.plans.")
    ]
    return {
        name: function
        for module in [*map(importlib.import_module, module_names), streams]
        for name, function in inspect.getmembers(module, inspect.isfunction)
        if function.__module__ == module.__name__
        and not name.startswith(("_", "read_"))
        and next(iter(inspect.signature(function).parameters), None) == "spark"
    }


def main(argv: Sequence[str] | None = None) -> None:
    arguments = _build_parser().parse_args(argv)
    logging.basicConfig(format="%(message)s\n")
    log.setLevel(logging.INFO)
    # Skip scratch cleanup for streams, which may be resumed, and "list", which needs no session.
    needs_cleanup = arguments.run not in (_run_stream, _list_queries)
    with scratch_space(_get_spark_session()) if needs_cleanup else nullcontext():
        arguments.run(arguments)


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(prog="rowcast", description=__doc__)
    subparsers = parser.add_subparsers(required=True)
    output_help = (
        "a new folder for the Parquet output; without it, a few rows are shown"
    )

    job = subparsers.add_parser("job", help="run a whole modelling job")
    job.add_argument("name", choices=JOBS)
    job.add_argument(
        "--metric", choices=METRICS, help="what the inactivity job tunes for"
    )
    job.set_defaults(run=_run_job)

    score = subparsers.add_parser(
        "score", help="apply a job's saved model to rows without labels"
    )
    score.add_argument(
        "name", choices=[name for name, spec in JOBS.items() if spec.score]
    )
    score.add_argument(
        "--model", required=True, help="the folder 'model' in the job's output"
    )
    score.set_defaults(run=_score)

    for command in (job, score):
        source = command.add_mutually_exclusive_group(required=True)
        source.add_argument("--data", help="the folder of the input tables")
        source.add_argument(
            "--csv", nargs="+", help="files, folders or globs with equal headers"
        )
        command.add_argument(
            "--declared-types",
            action="store_true",
            help="leave unknown CSV columns as text",
        )
        command.add_argument(
            "--multi-line",
            action="store_true",
            help="let quoted CSV values hold line breaks",
        )
        command.add_argument("--output", help=output_help)

    lines = subparsers.add_parser(
        "lines", help="store raw files for the strict loads and audits"
    )
    lines.add_argument(
        "--feed", nargs=2, action="append", required=True, metavar=("NAME", "FILES")
    )
    lines.add_argument(
        "--data", required=True, help="the folder to write the table of lines in"
    )
    lines.set_defaults(run=_store_lines)

    query = subparsers.add_parser("query", help="run one query")
    query.add_argument(
        "name", choices=find_queries(), metavar="name", help="see 'rowcast list'"
    )
    query.add_argument("--data", required=True, help="the folder of the input tables")
    query.add_argument("--output", help=output_help)
    query.set_defaults(run=_run_query)

    stream = subparsers.add_parser(
        "stream", help="keep a table current as files arrive"
    )
    stream.add_argument("name", choices=STREAMING_JOBS)
    stream.add_argument(
        "--landing", required=True, help="the folder where Parquet files arrive"
    )
    stream.add_argument(
        "--data", required=True, help="the folder of the lookups and saved models"
    )
    stream.add_argument(
        "--output", required=True, help="output and checkpoint; reuse it to resume"
    )
    stream.add_argument(
        "--every", help="such as '1 minute'; without it, catch up and stop"
    )
    stream.set_defaults(run=_run_stream)

    subparsers.add_parser("list", help="list the queries").set_defaults(
        run=_list_queries
    )
    return parser


def _get_spark_session() -> SparkSession:
    """Get a session with the UI disabled. Cluster settings come from spark-submit or defaults."""
    return (
        SparkSession.builder.appName("rowcast")
        .config("spark.ui.enabled", "false")
        .getOrCreate()
    )


def _inputs(arguments: argparse.Namespace) -> tuple[DataFrame, dict, dict[str, Report]]:
    """Load a job's input DataFrame, its lookups keyed by parameter name, and any load reports."""
    spark = _get_spark_session()
    table = JOBS[arguments.name].table
    lookups = {}
    reports = {}
    if arguments.csv:
        infer_types = not arguments.declared_types
        multi_line = arguments.multi_line
        df, reports["misfits"] = load_csv(
            spark, arguments.csv, table, infer_types, multi_line
        )
    else:
        df = read_table(spark, arguments.data, table)
    if table == trials.TABLE:
        lookups["country_groups"] = read_country_groups(
            spark, arguments.csv or arguments.data
        )
    return df, lookups, reports


def _run_job(arguments: argparse.Namespace) -> None:
    run = JOBS[arguments.name].run
    if arguments.metric:
        if "metric" not in inspect.signature(run).parameters:
            raise SystemExit(f"The job '{arguments.name}' has no choice of metric.")
        run = partial(run, metric=arguments.metric)
    df, lookups, reports = _inputs(arguments)
    result = run(df, **lookups)
    _write_or_show(
        replace(result, reports={**reports, **result.reports}), arguments.output
    )


def _score(arguments: argparse.Namespace) -> None:
    job, (df, lookups, reports) = JOBS[arguments.name], _inputs(arguments)
    scores = job.score(df, job.load(df.sparkSession, arguments.model), **lookups)
    _write_or_show(JobResult(scores, reports), arguments.output)


def _store_lines(arguments: argparse.Namespace) -> None:
    lines = read_lines(_get_spark_session(), dict(arguments.feed))
    lines.write.parquet(table_path(arguments.data, "export_lines"))


def _run_query(arguments: argparse.Namespace) -> None:
    query = find_queries()[arguments.name]
    writes_tables = (
        arguments.output and "output_dir" in inspect.signature(query).parameters
    )
    options = {"output_dir": f"{arguments.output}/tables"} if writes_tables else {}
    _write_or_show(
        JobResult(query(_get_spark_session(), arguments.data, **options), {}),
        arguments.output,
    )


def _run_stream(arguments: argparse.Namespace) -> None:
    job = STREAMING_JOBS[arguments.name](
        _get_spark_session(), arguments.data, arguments.output
    )
    job.follow(arguments.landing, arguments.every).awaitTermination()


def _list_queries(arguments: argparse.Namespace) -> None:
    for name, query in sorted(find_queries().items()):
        print(f"{name}: {inspect.getdoc(query).splitlines()[0]}")


def _write_or_show(result: JobResult, output_dir: str | None) -> None:
    df = result.logged()
    if output_dir:
        result.write(output_dir)
    else:
        df.show(truncate=False)
