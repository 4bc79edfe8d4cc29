"""Command-line interface. See ``python -m tillwise --help``."""

from __future__ import annotations

import argparse
import inspect
import logging
from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession

from tillwise.plans import (
    customers,
    data_quality,
    features,
    forecasting,
    loading,
    nightly,
    preparation,
    recommender_scoring,
    recommender_serving,
    recommender_training,
    trade,
)
from tillwise.plans.demand_evaluation import evaluate_saved_model
from tillwise.plans.demand_study import DEMAND_JOB, publish_saved_model_forecast
from tillwise.session import build_session
from tillwise.settings import HORIZON_DAYS, TEST_DAYS, parse_overrides
from tillwise.sources.outputs import OUTPUT_ROOT_SETTING, Outputs
from tillwise.sources.tables import FILE_FORMATS, RetailTables, TableFolder
from tillwise.streaming import jobs
from tillwise.workspace import create_local_dataframe, scratch

logger = logging.getLogger(__name__)

_QUERY_MODULES = (
    loading,
    preparation,
    data_quality,
    features,
    forecasting,
    customers,
    recommender_training,
    recommender_scoring,
    recommender_serving,
    trade,
    jobs,
    nightly,
)


def available_queries() -> dict[str, Callable[..., DataFrame]]:
    """Return the query modules' public functions that take ``(spark, data_dir)``, keyed by name."""
    return {
        name: function
        for module in _QUERY_MODULES
        for name, function in vars(module).items()
        if inspect.isfunction(function)
        and function.__module__ == module.__name__
        and not name.startswith("_")
        and list(inspect.signature(function).parameters)[:2] == ["spark", "data_dir"]
    }


def main(argv: Sequence[str] | None = None) -> int:
    """Run a command and return the exit code: 0 on success, 1 on error."""
    arguments = _build_parser().parse_args(argv)
    if arguments.command == "list":
        for name, query in available_queries().items():
            print(f"{name}: {inspect.getdoc(query).splitlines()[0]}")
        return 0

    logging.basicConfig(format="%(asctime)s %(levelname)s %(name)s: %(message)s")
    logging.getLogger("tillwise").setLevel(logging.INFO)
    try:
        with scratch(spark := build_session(dict(arguments.conf))):
            result_df = arguments.run(spark, arguments)
            if arguments.save:
                result_df.write.parquet(arguments.save)
            else:
                result_df.show(truncate=False)
    except Exception:
        logger.exception("%s failed", arguments.command)
        return 1
    return 0


def _nightly(spark: SparkSession, arguments: argparse.Namespace) -> DataFrame:
    flags = {"demand_only": arguments.demand_only, "promo_only": arguments.promo_only}
    options = flags | _settings(nightly.nightly_batch_run, arguments)
    return nightly.nightly_batch_run(
        spark, _build_table_folder(arguments), arguments.output_dir, **options
    )


def _forecast(spark: SparkSession, arguments: argparse.Namespace) -> DataFrame:
    tables = RetailTables(spark, _build_table_folder(arguments))
    outputs = Outputs(spark, arguments.output_dir)
    return publish_saved_model_forecast(tables, outputs, arguments.horizon_days)


def _evaluate(spark: SparkSession, arguments: argparse.Namespace) -> DataFrame:
    tables = RetailTables(spark, _build_table_folder(arguments))
    outputs = Outputs(spark, arguments.output_dir)
    model_dir = arguments.model_dir or outputs.latest_model_folder(DEMAND_JOB)
    return evaluate_saved_model(tables, outputs, model_dir, arguments.days).orderBy(
        "week"
    )


def _offers(spark: SparkSession, arguments: argparse.Namespace) -> DataFrame:
    tables = RetailTables(spark, _build_table_folder(arguments))
    outputs = Outputs(spark, arguments.output_dir)
    models_dir = arguments.models_dir or outputs.folder
    return recommender_serving.publish_offers(
        tables, outputs, models_dir, arguments.version
    )


def _score(spark: SparkSession, arguments: argparse.Namespace) -> DataFrame:
    outputs = Outputs(spark, arguments.output_dir)
    if arguments.version:
        versions = outputs.model_versions(recommender_training.RECOMMENDER)
        model_dir = versions.folder(arguments.version)
    else:
        model_dir = outputs.latest_model_folder(recommender_training.RECOMMENDER_JOB)
    return recommender_scoring.saved_model_scoring_job(
        spark, _build_table_folder(arguments), model_dir
    )


def _serve(spark: SparkSession, arguments: argparse.Namespace) -> DataFrame:
    outputs = Outputs(spark, arguments.output_dir)
    versions = outputs.model_versions(recommender_training.RECOMMENDER)
    versions.put_in_service(arguments.version)
    return create_local_dataframe(
        spark, [(arguments.version, versions.folder())], "version int, model string"
    )


def _runs(spark: SparkSession, arguments: argparse.Namespace) -> DataFrame:
    return (
        Outputs(spark, arguments.output_dir)
        .run_log()
        .orderBy("run_id", ascending=False)
    )


def _query(spark: SparkSession, arguments: argparse.Namespace) -> DataFrame:
    query = available_queries()[arguments.name]
    options = _settings(query, arguments)
    if "output_dir" not in inspect.signature(query).parameters:
        if arguments.output_dir:
            raise ValueError(
                f"{arguments.name} writes no files and takes no --output-dir"
            )
    elif arguments.output_dir or spark.conf.get(OUTPUT_ROOT_SETTING, None):
        options["output_dir"] = arguments.output_dir
    else:
        raise ValueError(
            f"{arguments.name} needs --output-dir or {OUTPUT_ROOT_SETTING}"
        )
    return query(spark, _build_table_folder(arguments), **options)


def _build_table_folder(arguments: argparse.Namespace) -> TableFolder:
    paths = dict(arguments.table)
    return TableFolder(arguments.data_dir, arguments.format, paths, arguments.multiline)


def _settings(job: Callable, arguments: argparse.Namespace) -> dict:
    """Parse ``--set`` overrides into keyword arguments for the job."""
    params = inspect.signature(job).parameters.values()
    defaults = {
        param.name: param.default
        for param in params
        if param.default is not param.empty
    }
    return parse_overrides(defaults, dict(arguments.set))


def _assignment(text: str) -> tuple[str, str]:
    name, separator, value = text.partition("=")
    if not separator:
        raise argparse.ArgumentTypeError(f"expected NAME=VALUE, not {text!r}")
    return name, value


def _build_parser() -> argparse.ArgumentParser:
    repeatable = {"type": _assignment, "action": "append", "default": []}

    common = argparse.ArgumentParser(add_help=False)
    common.add_argument(
        "--conf", metavar="KEY=VALUE", help="a Spark setting", **repeatable
    )
    common.add_argument(
        "--save", metavar="PATH", help="write the result as Parquet to a new path"
    )

    dirs = argparse.ArgumentParser(add_help=False)
    dirs.add_argument("data_dir", help="folder of the input tables")
    dirs.add_argument(
        "output_dir", help="folder of published tables, models and the run log"
    )

    inputs = argparse.ArgumentParser(add_help=False)
    inputs.add_argument("--format", choices=FILE_FORMATS, default="parquet")
    inputs.add_argument(
        "--table", metavar="NAME=PATH", help="a table kept elsewhere", **repeatable
    )
    inputs.add_argument(
        "--multiline",
        metavar="NAME",
        action="append",
        default=[],
        help="a CSV table, other than a master, whose values may span lines",
    )

    overrides = argparse.ArgumentParser(add_help=False)
    overrides.add_argument(
        "--set", metavar="NAME=VALUE", help="a setting of the job", **repeatable
    )

    parser = argparse.ArgumentParser(
        prog="tillwise", description="Retail analytics on Spark."
    )
    subparsers = parser.add_subparsers(dest="command", required=True)

    def add_command(
        name: str, handler: Callable, summary: str, *parents
    ) -> argparse.ArgumentParser:
        subparser = subparsers.add_parser(
            name, help=summary, parents=[*parents, common]
        )
        subparser.set_defaults(run=handler)
        return subparser

    batch = add_command(
        "nightly", _nightly, "train both models and publish", dirs, inputs, overrides
    )
    batch.add_argument(
        "--demand-only", action="store_true", help="leave out the recommender"
    )
    batch.add_argument(
        "--promo-only", action="store_true", help="leave out the forecast"
    )

    forecast = add_command(
        "forecast", _forecast, "forecast with the latest model", dirs, inputs
    )
    forecast.add_argument("--horizon-days", type=int, default=HORIZON_DAYS)

    evaluate = add_command(
        "evaluate", _evaluate, "judge a saved demand model", dirs, inputs
    )
    evaluate.add_argument(
        "--model-dir", help="a saved demand model; else the latest one"
    )
    evaluate.add_argument(
        "--days", type=int, default=TEST_DAYS, help="how many recent days count"
    )

    offers = add_command(
        "offers", _offers, "publish offers from a saved recommender", dirs, inputs
    )
    offers.add_argument(
        "--version", default="serving", help="latest, serving or a number"
    )
    offers.add_argument(
        "--models-dir", help="where the versions are saved; else output_dir"
    )

    score = add_command(
        "score", _score, "score requests with a saved recommender", dirs, inputs
    )
    score.add_argument(
        "--version", help="latest, serving or a number; else the nightly model"
    )

    serve = add_command(
        "serve", _serve, "mark a version of the recommender as the one in service"
    )
    serve.add_argument("output_dir")
    serve.add_argument("version", type=int)

    add_command("runs", _runs, "show the latest finished runs").add_argument(
        "output_dir"
    )

    query = add_command(
        "query", _query, "run one query or job by name", inputs, overrides
    )
    query.add_argument("name", choices=available_queries(), metavar="name")
    query.add_argument("data_dir", help="folder of the input tables")
    query.add_argument("--output-dir", help="for jobs that write files")

    subparsers.add_parser("list", help="list the queries and jobs")
    return parser
