"""Run a job or a query, or inspect a job's output."""

from __future__ import annotations

import argparse
import inspect
import logging
from collections.abc import Callable, Sequence
from datetime import date

from pyspark.sql import DataFrame, SparkSession

from larder.functions.risk import LEVEL_SCORES
from larder.operators.listing import ProductFilter
from larder.operators.recommend.hybrid import Blend
from larder.plans import campaigns, catalog, cycle, loading, markdown, models, reporting
from larder.queries import all_queries
from larder.session import build_session
from larder.sources.outputs import read_output
from larder.sources.schemas import LINE_TABLES
from larder.sources.store import FORMATS, Store
from larder.streaming import checkout, feedback, sales
from larder.streaming.runner import BatchConfig

JOBS: dict[str, Callable[..., DataFrame]] = {
    "load": loading.bulk_load,
    "load-table": loading.load_table,
    "backfill": catalog.backfill_revenue,
    "export-catalog": catalog.export_catalog,
    "review-catalog": catalog.review_live_catalog,
    "publish-views": reporting.publish_views,
    "export-risk": reporting.export_risk_scores,
    "escalate-discounts": markdown.escalate_discounts,
    "catch-up-markdowns": markdown.catch_up,
    "daily-run": markdown.daily_run,
    "day-cycle": cycle.day_cycle,
    "fit-tastes": models.publish_tastes,
    "refresh-snapshot": models.refresh_snapshot,
    "train-classifier": models.train_classifier,
    "recommend": campaigns.recommend,
    "points-campaign": campaigns.points_campaign,
    "personalized-plan": campaigns.personalized_plan,
    "neighbour-offers": campaigns.neighbour_offers,
    "checkout": checkout.run_checkout,
    "ingest-feedback": feedback.ingest_feedback,
    "retrain-on-feedback": feedback.retrain_on_feedback,
    "track-stock": sales.track_stock,
    "track-last-purchases": sales.track_last_purchases,
    "track-weekly-sales": sales.track_weekly_sales,
    "write-back-discounts": sales.write_back_discounts,
    "monitor-risk": sales.monitor_risk,
}

# Each command exposes only the options that match a parameter of its target function.
_OPTIONS = {
    "as_of": {
        "type": date.fromisoformat,
        "help": "the day to report on, as YYYY-MM-DD",
    },
    "count": {"type": int, "help": "offers per shopper"},
    "weeks": {"type": int, "help": "weeks to look back"},
    "days": {"type": int, "help": "consecutive days to mark down"},
    "rank": {"type": int, "help": "number of latent tastes"},
    "every": {"type": int, "help": "interactions between refits"},
    "mode": {"choices": catalog.BACKFILL_MODES},
    "table": {"choices": list(LINE_TABLES)},
    "files": {
        "help": "folder of CSV files to load instead of the store's waiting lines"
    },
    "clear": {"action": "store_true", "help": "start from empty tables"},
    "models": {"help": "output folder of a job that saved both models"},
    "exact": {
        "action": argparse.BooleanOptionalAction,
        "help": "search similar products exactly",
    },
    "max_steps": {
        "type": int,
        "help": "iterations that the taste model may take to settle",
    },
    "user_ids": {"nargs": "+", "help": "serve only these shoppers"},
    "product_ids": {"nargs": "+", "help": "look up only these products"},
    "priced": {
        "action": "store_true",
        "help": "add product details and dynamic prices",
    },
    "taste_weight": {"type": float},
    "content_weight": {"type": float},
    "include_bought": {
        "action": "store_true",
        "help": "let tastes suggest products that a shopper has bought",
    },
    "boost_urgent": {
        "action": argparse.BooleanOptionalAction,
        "help": "boost suggestions by taste with urgency",
    },
    "exact_tastes": {
        "action": "store_true",
        "help": "search suggestions by taste exactly",
    },
    "min_urgency": {
        "type": float,
        "help": "the least urgency of a reported price change",
    },
    "limit": {"type": int, "help": "price changes to report"},
    "describe_discount": {
        "action": "store_true",
        "help": "name the discount band in a product's text",
    },
    "reprice": {"action": "store_true", "help": "let prices react to every sale"},
    "product_id": {},
    "category": {},
    "min_level": {"choices": list(LEVEL_SCORES)},
    "min_margin": {"type": float},
    "page": {"type": int},
    "page_size": {"type": int},
    "diet_type": {},
    "min_discount": {"type": float},
    "max_days": {"type": int},
    "include_expired": {"action": "store_true"},
    "files_per_batch": {"type": int},
    "interval": {"help": "keep running with a batch this often, e.g. '1 minute'"},
}

# Parameters that take a config object built from several options.
_OPTION_GROUPS = {"batching": BatchConfig, "wanted": ProductFilter, "blend": Blend}


def _add_options(parser: argparse.ArgumentParser, target: Callable) -> None:
    for name, parameter in inspect.signature(target).parameters.items():
        if name in _OPTION_GROUPS:
            _add_options(parser, _OPTION_GROUPS[name])
        elif name in _OPTIONS:
            flag = "--" + name.replace("_", "-")
            required = parameter.default is parameter.empty
            parser.add_argument(
                flag, required=required, default=argparse.SUPPRESS, **_OPTIONS[name]
            )


def _get_target_kwargs(arguments: argparse.Namespace, target: Callable) -> dict:
    params = inspect.signature(target).parameters
    configs = {
        name: cls(**_get_target_kwargs(arguments, cls))
        for name, cls in _OPTION_GROUPS.items()
        if name in params
    }
    return configs | {
        name: getattr(arguments, name)
        for name in params
        if name in _OPTIONS and name in arguments
    }


def _run_job(spark: SparkSession, arguments: argparse.Namespace) -> DataFrame:
    store = Store(spark, arguments.input, arguments.format).after(*arguments.after)
    return arguments.target(
        store, arguments.output, **_get_target_kwargs(arguments, arguments.target)
    )


def _run_query(spark: SparkSession, arguments: argparse.Namespace) -> DataFrame:
    return arguments.target(
        spark, arguments.input, **_get_target_kwargs(arguments, arguments.target)
    )


def _read_table(spark: SparkSession, arguments: argparse.Namespace) -> DataFrame:
    return read_output(spark, arguments.output, arguments.table)


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(prog="larder", description=__doc__)
    commands = parser.add_subparsers(required=True, metavar="command")

    def add_command(
        subparsers, name: str, target: Callable, handler: Callable
    ) -> argparse.ArgumentParser:
        command = subparsers.add_parser(
            name, help=target.__doc__.splitlines()[0], description=target.__doc__
        )
        command.set_defaults(target=target, run=handler)
        command.add_argument(
            "--where", help="keep only the result's rows that meet this SQL condition"
        )
        command.add_argument(
            "--save",
            help="write the result to this new Parquet folder instead of printing it",
        )
        command.add_argument(
            "--rows",
            type=int,
            default=20,
            help="how many of the result's rows to print",
        )
        _add_options(command, target)
        return command

    for name, job in JOBS.items():
        command = add_command(commands, name, job, _run_job)
        command.add_argument(
            "--input",
            required=True,
            help="folder or catalog schema of the store's tables",
        )
        command.add_argument("--format", choices=FORMATS, default="parquet")
        command.add_argument(
            "--after",
            nargs="+",
            default=[],
            help="output folders of earlier jobs to go on from",
        )
        command.add_argument(
            "--output", required=True, help="this job's own output folder"
        )

    queries = commands.add_parser(
        "query", help="Run a ready-made query."
    ).add_subparsers(required=True, metavar="name")
    for name, query in all_queries().items():
        add_command(queries, name, query, _run_query).add_argument(
            "--input", required=True, help="folder of Parquet tables"
        )

    show_command = add_command(commands, "show", read_output, _read_table)
    show_command.add_argument("--output", required=True, help="the job's output folder")
    show_command.add_argument("--table", required=True)
    return parser


def main(argv: Sequence[str] | None = None) -> None:
    """Parse the command-line arguments and run the selected command."""
    arguments = _build_parser().parse_args(argv)
    logging.basicConfig(format="%(asctime)s %(name)s: %(message)s")
    logging.getLogger("larder").setLevel(logging.INFO)
    result = arguments.run(build_session(), arguments)
    if arguments.where:
        result = result.filter(arguments.where)
    if arguments.save:
        result.write.parquet(arguments.save)
    else:
        result.show(arguments.rows, truncate=False)
