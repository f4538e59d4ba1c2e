"""Command-line interface. Each subcommand's arguments are derived from its job function's signature."""

import argparse
import inspect
import logging
from collections.abc import Callable, Sequence

from pyspark.sql import SparkSession

from patronage.jobs import graph, loads, mining, predictions, reviews
from patronage.plans.lineage import scratch_scope
from patronage.queries.catalogue import all_queries
from patronage.session import build_session


def run_query(spark: SparkSession, name: str, data_dir: str, output_path: str) -> None:
    """Run a predefined query and write the result as Parquet."""
    all_queries()[name](spark, data_dir).write.parquet(output_path)


def show_predictor_comparison(
    spark: SparkSession, train_path: str, validation_path: str
) -> None:
    """Print the coverage and RMSE of every predictor."""
    predictions.compare_predictors(spark, train_path, validation_path).show(
        truncate=False
    )


COMMANDS: dict[str, Callable] = {
    "profile": reviews.profile_reviews,
    "states": reviews.rank_states_by_stars,
    "itemsets": mining.find_frequent_sets,
    "active-itemsets": mining.find_active_user_sets,
    "similar": mining.find_similar_businesses,
    "rating-files": predictions.make_rating_files,
    "predict": predictions.predict_ratings,
    "compare": show_predictor_comparison,
    "betweenness": graph.score_edges,
    "communities": graph.find_communities,
    "load-reviews": loads.load_review_files,
    "load-ratings": loads.load_rating_files,
    "merge-listings": loads.merge_listing_files,
    "merge-ratings": loads.merge_rating_files,
    "query": run_query,
}


def build_parser() -> argparse.ArgumentParser:
    """Build a parser with one subcommand per entry in :data:`COMMANDS`, using job docstrings as help text."""
    parser = argparse.ArgumentParser(
        prog="patronage", description="Spark analytics on reviews, visits and ratings."
    )
    subparsers = parser.add_subparsers(dest="command", required=True, metavar="command")
    for name, job in COMMANDS.items():
        doc = inspect.getdoc(job).replace("``", "")
        subparser = subparsers.add_parser(
            name,
            help=doc.splitlines()[0],
            description=doc,
            formatter_class=argparse.RawDescriptionHelpFormatter,
        )
        _add_arguments(subparser, job)
    query_help = (
        f"  {name}\n      {inspect.getdoc(query)}"
        for name, query in all_queries().items()
    )
    subparsers.choices["query"].epilog = "\n".join(["queries:", *query_help])
    return parser


def main(argv: Sequence[str] | None = None) -> None:
    """Parse ``argv`` and run the selected job."""
    parser = build_parser()
    arguments = vars(parser.parse_args(argv))
    command = arguments.pop("command")
    if command == "query" and arguments["name"] not in all_queries():
        parser.error(
            f"there is no query {arguments['name']!r}; 'patronage query --help' lists them"
        )
    logging.basicConfig(format="%(message)s")
    logging.getLogger("patronage").setLevel(logging.INFO)
    spark = build_session(f"patronage {command}")
    with scratch_scope(spark):
        COMMANDS[command](spark, **arguments)


def _add_arguments(subparser: argparse.ArgumentParser, job: Callable) -> None:
    """Add the job's required parameters as positional arguments and the rest as options, skipping the session."""
    for parameter in list(inspect.signature(job).parameters.values())[1:]:
        arg_type = (
            _parse_count_or_all
            if parameter.annotation == int | None
            else parameter.annotation
        )
        if parameter.default is parameter.empty:
            subparser.add_argument(parameter.name, type=arg_type)
        else:
            option = f"--{parameter.name.replace('_', '-')}"
            subparser.add_argument(
                option,
                type=arg_type,
                default=parameter.default,
                help="default: %(default)s",
            )


def _parse_count_or_all(text: str) -> int | None:
    return None if text == "all" else int(text)
