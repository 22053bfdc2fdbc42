"""Command-line interface: one subcommand per job, plus ``query`` for running individual queries."""

import argparse
import inspect
import logging
from collections.abc import Callable, Sequence
from dataclasses import replace

from pyspark.sql import DataFrame

from tierwise import plans
from tierwise.jobs import (
    dashboard,
    deliveries,
    features,
    ingest,
    predictor,
    profile,
    study,
    submission,
    tuning,
    validation,
)
from tierwise.models.settings import DEFAULT_SETTINGS, ModelSettings
from tierwise.operators.checks import CheckFailed
from tierwise.session import build_session
from tierwise.sources import files
from tierwise.streaming import lookup, runs, visits
from tierwise.streaming.runner import StreamSchedule

log = logging.getLogger(__name__)

JOBS: dict[str, Callable[..., DataFrame]] = {
    "study": study.run_study,
    "profile": profile.run_profile,
    "fit-features": features.fit_features,
    "apply-features": features.apply_features,
    "cross-validate": validation.run_cross_validation,
    "cross-validate-lookup": validation.cross_validate_lookup,
    "cross-validate-cascade": validation.cross_validate_cascade,
    "analyse-errors": validation.run_error_analysis,
    "find-rounds": validation.find_stopping_rounds,
    "tune": tuning.tune_trees,
    "fit": predictor.fit_predictor,
    "predict": predictor.predict_with_saved,
    "score-delivery": predictor.score_delivery,
    "submit": submission.run_submission,
    "submit-baseline": submission.export_lookup_baseline,
    "check-export": submission.check_export,
    "dashboard": dashboard.build_dashboard,
    "ingest-visits": ingest.ingest_visits,
    "ingest-complaints": ingest.ingest_complaints,
    "ingest-log": ingest.ingest_run_log,
    "append-log": ingest.write_run_log,
    "upsert-visits": deliveries.upsert_training_visits,
    "upsert-complaints": deliveries.upsert_complaints,
    "refresh-lookup": deliveries.refresh_lookup,
    "stream-predict": visits.predict_arrivals,
    "stream-route": visits.route_arrivals,
    "stream-lookup": lookup.maintain_lookup,
    "stream-coverage": lookup.watch_daily_coverage,
    "stream-experiments": runs.track_experiments,
    "stream-log": runs.track_run_log,
}


def _add_model_options(parser: argparse.ArgumentParser) -> None:
    parser.add_argument(
        "--rounds", type=int, help="most boosting rounds of the general model"
    )
    parser.add_argument(
        "--specialist-rounds", type=int, help="boosting rounds of the specialist"
    )
    parser.add_argument("--max-terms", type=int, help="size of the text vocabulary")
    parser.add_argument(
        "--tree-rows",
        type=int,
        help="rows per class that the general model's trees see; 0 for all",
    )
    parser.add_argument(
        "--no-text-scores",
        action="store_true",
        help="give the trees no regression on the terms",
    )


def _build_model_settings(args: argparse.Namespace) -> ModelSettings:
    settings = (
        replace(DEFAULT_SETTINGS, text_scorer=None)
        if args.no_text_scores
        else DEFAULT_SETTINGS
    )
    if args.tree_rows is not None:
        settings = replace(settings, tree_rows_per_class=args.tree_rows or None)
    if args.rounds is not None:
        settings = settings.with_general(max_rounds=args.rounds)
    if args.specialist_rounds is not None:
        settings = settings.with_specialist(max_rounds=args.specialist_rounds)
    if args.max_terms is not None:
        settings = replace(
            settings, text=replace(settings.text, max_terms=args.max_terms)
        )
    return settings


def _add_command(subparsers, name: str, function: Callable[..., DataFrame]) -> None:
    """Add a subcommand that exposes the function's path parameters as positional arguments and the rest as options."""
    description = inspect.getdoc(function).replace("``", "")
    parser = subparsers.add_parser(
        name,
        help=description.splitlines()[0].replace("%", "%%"),
        description=description,
    )
    parser.set_defaults(function=function)
    for parameter in inspect.signature(function).parameters.values():
        if parameter.name.endswith(("_dir", "_path")):
            parser.add_argument(parameter.name)
        elif parameter.name == "settings":
            _add_model_options(parser)
        elif parameter.name == "schedule":
            parser.add_argument(
                "--every",
                help="keep running, and look for new files this often, e.g. '30 seconds'",
            )
            parser.add_argument(
                "--files-per-batch", type=int, default=StreamSchedule.files_per_batch
            )
            parser.add_argument(
                "--partitions",
                type=int,
                help="partitions of the stream's state; about one per core",
            )
        elif parameter.name == "run_name":
            parser.add_argument(
                "--run-name",
                help="log at most one record under this name, however often retried",
            )
        elif parameter.name == "pattern":
            parser.add_argument(
                "--pattern",
                default=parameter.default,
                help="regular expression for the complaint",
            )
        elif parameter.name == "strict":
            parser.add_argument(
                "--strict",
                action="store_true",
                help="exit with an error if the check is not passed",
            )
    parser.add_argument(
        "--save",
        metavar="PATH",
        help="write the whole result as Parquet to a new folder",
    )
    parser.add_argument(
        "--show",
        metavar="ROWS",
        type=int,
        default=20,
        help="rows of the result to print",
    )
    parser.add_argument(
        "--conf",
        metavar="KEY=VALUE",
        action="append",
        default=[],
        help="a Spark setting",
    )


def build_parser() -> argparse.ArgumentParser:
    """Build the argument parser with all job and query subcommands."""
    parser = argparse.ArgumentParser(
        prog="tierwise", description="Tiered acuity prediction on Spark."
    )
    subparsers = parser.add_subparsers(metavar="COMMAND", required=True)
    for name, job in JOBS.items():
        _add_command(subparsers, name, job)
    query_parser = subparsers.add_parser(
        "query", help="Run one query over the input tables."
    )
    query_subparsers = query_parser.add_subparsers(metavar="QUERY", required=True)
    for name, function in plans.get_query_catalogue().items():
        _add_command(query_subparsers, name, function)
    return parser


def _build_job_arguments(args: argparse.Namespace) -> dict:
    job_parameters = inspect.signature(args.function).parameters
    job_kwargs = {
        name: value for name, value in vars(args).items() if name in job_parameters
    }
    if "settings" in job_parameters:
        job_kwargs["settings"] = _build_model_settings(args)
    if "schedule" in job_parameters:
        job_kwargs["schedule"] = StreamSchedule(
            args.files_per_batch, args.every, args.partitions
        )
    return job_kwargs


def main(argv: Sequence[str] | None = None) -> int:
    """Run a command and return its exit code, which is 1 if a path is unusable or a check fails."""
    parser = build_parser()
    args = parser.parse_args(argv)
    if malformed := [setting for setting in args.conf if "=" not in setting]:
        parser.error(f"--conf takes KEY=VALUE, not {malformed[0]!r}")
    try:
        job_kwargs = _build_job_arguments(args)
    except ValueError as error:
        parser.error(str(error))

    logging.basicConfig(format="%(levelname)s %(message)s")
    logging.getLogger(__package__).setLevel(logging.INFO)
    spark = build_session(settings=dict(setting.split("=", 1) for setting in args.conf))
    try:
        if args.save and files.exists(spark, args.save):
            raise FileExistsError(f"{args.save} exists already.")
        result_df = args.function(spark, **job_kwargs)
    except (
        CheckFailed,
        FileExistsError,
        FileNotFoundError,
        NotADirectoryError,
    ) as error:
        log.error("%s", error)
        return 1
    if args.save:
        result_df.write.parquet(args.save)
        result_df = spark.read.schema(result_df.schema).parquet(args.save)
    result_df.orderBy(*result_df.columns[:2]).show(args.show, truncate=60)
    return 0
