"""Ingest a movie catalog, train a similarity model on it, and query both."""

import argparse
import logging
import sys
from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession

from reelkin.functions.text import english_stop_words
from reelkin.jobs.catalog import publish_messages
from reelkin.jobs.deployment import Deployment, Inputs, setup_and_train
from reelkin.jobs.training import landed_records, train_and_publish
from reelkin.model import NEIGHBORS
from reelkin.operators.browse import FULL_CARD, browse, paginate
from reelkin.operators.csv_records import parse_records, reporting_wrong_headers
from reelkin.operators.recommend import recommend
from reelkin.plans.directory import all_queries
from reelkin.session import cluster_session, local_session
from reelkin.sources.assets import list_assets
from reelkin.sources.csv_files import read_csv_folder
from reelkin.sources.model_store import load_model
from reelkin.sources.store import VersionNotFoundError
from reelkin.sources.topics import open_topic, read_messages
from reelkin.streaming.deliveries import FLUSH_INTERVAL, LIVE_INTERVAL
from reelkin.streaming.landing import land_stream
from reelkin.streaming.monitoring import dashboard, read_panel
from reelkin.streaming.training import RETRAIN_INTERVAL, refresh_from_folder

# Maximum number of rows shown when a result is printed instead of written.
MAX_DISPLAY_ROWS = 100

Command = Callable[[SparkSession, argparse.Namespace], DataFrame | None]


def main(argv: Sequence[str] | None = None) -> int:
    """Run one command and return the exit status."""
    args = _build_parser().parse_args(argv)
    logging.basicConfig(format="%(asctime)s %(levelname)s %(message)s")
    logging.getLogger(__package__).setLevel(logging.INFO)
    spark = SparkSession.getActiveSession()
    if spark is None:
        spark = (
            local_session(args.local) if args.local else cluster_session()
        ).getOrCreate()
    try:
        result_df = args.run(spark, args)
    except VersionNotFoundError as error:
        print(error, file=sys.stderr)
        return 1
    if result_df is not None and args.output:
        result_df.write.parquet(args.output)
    elif result_df is not None:
        result_df.show(MAX_DISPLAY_ROWS, truncate=False)
    return 0


def _setup(spark: SparkSession, args: argparse.Namespace) -> DataFrame:
    """Store the catalog and the posters, then train on whatever has landed."""
    deployment = Deployment(spark, args.root)
    inputs = Inputs.from_folders(
        spark, args.catalog, args.posters, _get_batches_path(deployment, args)
    )
    setup_and_train(inputs, deployment, args.dedupe, args.exact)
    return deployment.inventory()


def _publish(spark: SparkSession, args: argparse.Namespace) -> None:
    """Send every row of the catalog's CSV export to the topic."""
    with reporting_wrong_headers(
        read_csv_folder(spark, args.catalog, required=True)
    ) as files_df:
        publish_messages(parse_records(files_df), open_topic(args.topic))


def _land(spark: SparkSession, args: argparse.Namespace) -> None:
    """Land the topic's messages as CSV batches."""
    batch_store = Deployment(spark, args.root).batch_store
    land_stream(
        _read_topic_messages(spark, args), batch_store, args.interval
    ).awaitTermination()


def _monitor(spark: SparkSession, args: argparse.Namespace) -> None:
    """Keep the ingestion panel current."""
    panel_store = Deployment(spark, args.root).panel_store
    dashboard(
        _read_topic_messages(spark, args), panel_store, args.interval
    ).awaitTermination()


def _panel(spark: SparkSession, args: argparse.Namespace) -> DataFrame:
    """Show the messages received so far, and the open batch with its last rows."""
    return read_panel(Deployment(spark, args.root).panel_store).orderBy("position")


def _train(spark: SparkSession, args: argparse.Namespace) -> None:
    """Train once on all landed batches and publish the model."""
    deployment = Deployment(spark, args.root)
    records_df = landed_records(
        read_csv_folder(spark, _get_batches_path(deployment, args))
    )
    train_and_publish(
        records_df,
        english_stop_words(),
        deployment.model_store,
        args.dedupe,
        args.exact,
    )


def _refresh(spark: SparkSession, args: argparse.Namespace) -> None:
    """Retrain and publish whenever new batches have landed."""
    deployment = Deployment(spark, args.root)
    refresh_from_folder(
        _get_batches_path(deployment, args),
        english_stop_words(),
        deployment.arrival_store,
        deployment.model_store,
        args.interval,
        args.exact,
        args.dedupe,
    ).awaitTermination()


def _browse(spark: SparkSession, args: argparse.Namespace) -> DataFrame:
    """Show a page of the movies whose title matches a regular expression."""
    deployment = Deployment(spark, args.root)
    cards_df = browse(
        deployment.catalog(),
        _get_poster_listing(deployment, args),
        args.search,
        args.page,
    )
    return cards_df.select("position", "total_hits", *FULL_CARD, "poster_url")


def _titles(spark: SparkSession, args: argparse.Namespace) -> DataFrame:
    """Show a page of the titles that recommendations can be asked for."""
    model = load_model(Deployment(spark, args.root).model_store, args.version)
    sort_columns = ["name", model.key]
    page_df = paginate(
        model.features.select(*sort_columns).dropna(), args.page, order=sort_columns
    )
    return page_df.select("position", "total_hits", "name").orderBy("position")


def _recommend(spark: SparkSession, args: argparse.Namespace) -> DataFrame:
    """Show the movies most like a title."""
    deployment = Deployment(spark, args.root)
    model = load_model(deployment.model_store, args.version)
    return recommend(
        model,
        deployment.catalog(),
        _get_poster_listing(deployment, args),
        args.title,
        args.count,
    )


def _query(spark: SparkSession, args: argparse.Namespace) -> DataFrame:
    """Run a ready-made query over a folder of Parquet tables."""
    return all_queries()[args.name](spark, args.data_dir)


def _read_topic_messages(spark: SparkSession, args: argparse.Namespace) -> DataFrame:
    return read_messages(spark, args.topic, **dict(args.source_option))


def _get_poster_listing(deployment: Deployment, args: argparse.Namespace) -> DataFrame:
    return (
        list_assets(deployment.spark, args.bucket)
        if args.bucket
        else deployment.listing()
    )


def _get_batches_path(deployment: Deployment, args: argparse.Namespace) -> str:
    return args.batches or deployment.batch_store.root


_ARGUMENTS = {
    "root": {"help": "folder that holds the service's stores"},
    "title": {"help": "a movie's exact name"},
    "name": {
        "choices": sorted(all_queries()),
        "metavar": "name",
        "help": "one of: %(choices)s",
    },
    "data_dir": {"help": "folder with a <table>.parquet for each input table"},
    "--catalog": {"required": True, "help": "CSV file, or folder of them"},
    "--posters": {"required": True, "help": "folder of .jpg files"},
    "--topic": {"required": True, "help": "kafka://host:port/name, or a folder"},
    "--source-option": {
        "nargs": 2,
        "action": "append",
        "default": [],
        "metavar": ("NAME", "VALUE"),
        "help": "option of Spark's stream source, such as maxOffsetsPerTrigger",
    },
    "--batches": {
        "help": "folder of batch files (default: those landed under the root)"
    },
    "--bucket": {
        "help": "folder whose posters/ are available (default: those stored by setup)"
    },
    "--search": {"default": "", "help": "found anywhere in a title, ignoring case"},
    "--page": {"type": int, "default": 1},
    "--count": {
        "type": int,
        "default": NEIGHBORS,
        "help": "how many movies to recommend",
    },
    "--version": {"type": int, "help": "model version (default: the newest)"},
    "--keep-replays": {
        "dest": "dedupe",
        "action": "store_false",
        "help": "make every landed record an item, instead of each movie's newest",
    },
    "--approximate": {
        "dest": "exact",
        "action": "store_false",
        "help": "find nearly the best neighbors, for catalogs too large to score every pair",
    },
}


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(prog=__package__, description=__doc__)
    parser.add_argument(
        "--local", type=int, metavar="CORES", help="run on this machine alone"
    )
    parser.add_argument(
        "--output", help="write the result to this new folder, as Parquet"
    )
    subparsers = parser.add_subparsers(required=True, metavar="command")

    def add_command(
        name: str, handler: Command, *arguments: str, interval: str | None = None
    ) -> None:
        subparser = subparsers.add_parser(
            name, help=handler.__doc__, description=handler.__doc__
        )
        subparser.set_defaults(run=handler)
        for argument in arguments:
            subparser.add_argument(argument, **_ARGUMENTS[argument])
        if interval:
            once_options = {
                "action": "store_const",
                "const": None,
                "help": "catch up, then stop",
            }
            subparser.add_argument(
                "--interval", default=interval, help="default: %(default)s"
            )
            subparser.add_argument("--once", dest="interval", **once_options)

    training_flags = ("--batches", "--keep-replays", "--approximate")
    add_command("setup", _setup, "root", "--catalog", "--posters", *training_flags)
    add_command("publish", _publish, "--catalog", "--topic")
    add_command(
        "land", _land, "root", "--topic", "--source-option", interval=FLUSH_INTERVAL
    )
    add_command(
        "monitor",
        _monitor,
        "root",
        "--topic",
        "--source-option",
        interval=LIVE_INTERVAL,
    )
    add_command("panel", _panel, "root")
    add_command("train", _train, "root", *training_flags)
    add_command("refresh", _refresh, "root", *training_flags, interval=RETRAIN_INTERVAL)
    add_command("browse", _browse, "root", "--search", "--page", "--bucket")
    add_command("titles", _titles, "root", "--page", "--version")
    add_command(
        "recommend", _recommend, "root", "title", "--count", "--version", "--bucket"
    )
    add_command("query", _query, "name", "data_dir")
    return parser
