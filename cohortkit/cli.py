"""Command-line interface for batch jobs, predefined queries and incremental table updates."""

import argparse
import inspect
import logging
from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamWriter

from cohortkit.features.apps import count_labels_per_app
from cohortkit.features.devices import first_phones, get_training_devices
from cohortkit.features.extracts import sample_devices, filter_dataset_by_devices
from cohortkit.features.stores import PhoneStore
from cohortkit.jobs import (
    brand_boosting,
    category_submission,
    feature_family_ensemble,
    pca_ensemble,
    phone_model,
    select_then_logistic,
)
from cohortkit.jobs.rescoring import ScoreStore
from cohortkit.ml.persistence import is_saved, save_stage
from cohortkit.operators.columns import union_all
from cohortkit.plans.catalog import find_queries
from cohortkit.runtime.files import join_path
from cohortkit.runtime.session import build_session
from cohortkit.runtime.workspace import materialize, scratch_folder
from cohortkit.sources.dataset import Dataset, load_dataset, open_dataset, write_dataset
from cohortkit.sources.deliveries import read_lines
from cohortkit.sources.schemas import SCHEMAS
from cohortkit.sources.submissions import read_submission, write_submission_file
from cohortkit.streaming import ingest, scoring, upserts
from cohortkit.streaming.replay import read_parquet_stream

StreamSource = Callable[[str], DataFrame]
"""A callable that maps a table name to a streaming DataFrame of its new rows."""

JOBS = {
    "select-then-logistic": select_then_logistic,
    "brand-boosting": brand_boosting,
    "feature-family-ensemble": feature_family_ensemble,
    "pca-ensemble": pca_ensemble,
    "category-submission": category_submission,
}


def _build_event_log_stream(
    spark: SparkSession, data: Dataset, arrivals: StreamSource, folder: str
) -> DataStreamWriter:
    """Deduplicate incoming events and write them partitioned by day."""
    return ingest.ingest_events(arrivals("device_events"), folder)


def _build_event_counts_stream(
    spark: SparkSession, data: Dataset, arrivals: StreamSource, folder: str
) -> DataStreamWriter:
    """Incrementally update the event count for each device."""
    return upserts.count_device_events(
        arrivals("device_events"), upserts.device_event_counts_table(spark, folder)
    )


def _build_first_phones_stream(
    spark: SparkSession, data: Dataset, arrivals: StreamSource, folder: str
) -> DataStreamWriter:
    """Upsert the earliest phone record for each device."""
    return upserts.keep_first_phones(
        arrivals("device_brands"), upserts.first_phones_table(spark, folder)
    )


def _build_app_counts_stream(
    spark: SparkSession, data: Dataset, arrivals: StreamSource, folder: str
) -> DataStreamWriter:
    """Incrementally update app counts per event, using labels from the input tables."""
    table = upserts.event_app_counts_table(spark, folder)
    return upserts.count_event_apps(
        arrivals("app_events"), count_labels_per_app(data), table
    )


def _build_event_pairs_stream(
    spark: SparkSession, data: Dataset, arrivals: StreamSource, folder: str
) -> DataStreamWriter:
    """Join the device event and app event streams, regardless of arrival order."""
    table = upserts.event_pairs_table(spark, folder)
    return upserts.pair_events_with_apps(
        arrivals("device_events"), arrivals("app_events"), table
    )


def _build_scores_stream(
    spark: SparkSession, data: Dataset, arrivals: StreamSource, folder: str
) -> DataStreamWriter:
    """Score incoming test devices. The model is trained on the input tables on the first run only."""
    model_path = join_path(folder, "_model")
    phones = materialize(first_phones(data))
    if not is_saved(spark, model_path):
        save_stage(
            spark, phone_model.train(get_training_devices(data), phones), model_path
        )
    return scoring.score_stream(arrivals("test_devices"), phones, model_path, folder)


STREAMS = {
    "event-log": _build_event_log_stream,
    "event-counts": _build_event_counts_stream,
    "first-phones": _build_first_phones_stream,
    "app-counts": _build_app_counts_stream,
    "event-pairs": _build_event_pairs_stream,
    "scores": _build_scores_stream,
}


def _run_job(spark: SparkSession, arguments: argparse.Namespace) -> str:
    """Train a classifier, score the test devices and write a submission."""
    job = JOBS[arguments.name]
    folder = arguments.input
    category_file = arguments.category_file
    if arguments.trial:
        data = load_dataset(spark, folder, job.TABLES, category_file)
        folder = scratch_folder(spark, "trial")
        write_dataset(
            filter_dataset_by_devices(
                data, sample_devices(data, arguments.trial, seed=0)
            ),
            folder,
            job.TABLES,
        )
    options = (
        {"category_file": category_file}
        if "label_categories" in job.TABLES and not arguments.trial
        else {}
    )
    path = job.run(spark, folder, arguments.output, **options).submission_path
    if arguments.single_file:
        return write_submission_file(
            read_submission(spark, path), folder, arguments.output
        )
    return path


def _run_query(spark: SparkSession, arguments: argparse.Namespace) -> str:
    """Write the result of a predefined query to a new Parquet directory."""
    find_queries()[arguments.name](spark, arguments.input).write.parquet(
        arguments.output
    )
    return arguments.output


def _run_stream(spark: SparkSession, arguments: argparse.Namespace) -> str:
    """Incrementally update a table from the Parquet files in INBOX/<table name>."""

    def read_stream(table_name: str) -> DataFrame:
        return read_parquet_stream(
            spark, join_path(arguments.inbox, table_name), SCHEMAS[table_name]
        )

    writer = STREAMS[arguments.name](
        spark, open_dataset(spark, arguments.input), read_stream, arguments.output
    )
    trigger = (
        {"processingTime": arguments.every}
        if arguments.every
        else {"availableNow": True}
    )
    writer.trigger(**trigger).start().awaitTermination()
    return arguments.output


def _merge_phones(spark: SparkSession, arguments: argparse.Namespace) -> str:
    """Merge a delivery of phone CSV files into a phone table initialized from the input dataset."""
    store = PhoneStore(spark, arguments.output)
    store.start_from(open_dataset(spark, arguments.input).device_brands)
    store.merge_delivery(
        arguments.delivery, read_lines(spark, arguments.files, "brands")
    )
    return arguments.output


def _rescore(spark: SparkSession, arguments: argparse.Namespace) -> str:
    """Update stored scores from a CSV delivery. The model is trained on the input on the first run only."""
    store = ScoreStore(spark, arguments.output)
    store.start_from(open_dataset(spark, arguments.input))
    feed_paths = {"brands": arguments.phone_files, "events": arguments.event_files}
    if feed_dfs := [
        read_lines(spark, path, feed) for feed, path in feed_paths.items() if path
    ]:
        store.apply_delivery(arguments.delivery, union_all(feed_dfs))
    return arguments.output


def _get_doc_summary(obj: object) -> str:
    return inspect.getdoc(obj).splitlines()[0]


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(
        prog="cohortkit", description="Predict each device's demographic group."
    )
    subparsers = parser.add_subparsers(dest="command", required=True)

    def add_command(
        name: str, handler: Callable, choices: dict | None = None
    ) -> argparse.ArgumentParser:
        subparser = subparsers.add_parser(
            name,
            help=_get_doc_summary(handler),
            description=_get_doc_summary(handler),
            epilog="\n".join(
                f"{choice:30}{_get_doc_summary(target)}"
                for choice, target in (choices or {}).items()
            ),
            formatter_class=argparse.RawDescriptionHelpFormatter,
        )
        subparser.set_defaults(run=handler)
        if choices:
            subparser.add_argument(
                "name", choices=choices, metavar="NAME", help="one of the names below"
            )
        subparser.add_argument(
            "--input",
            required=True,
            help="the folder with the input tables, as Parquet or CSV",
        )
        subparser.add_argument("--output", required=True, help="the folder to write to")
        subparser.add_argument(
            "--master", help="the Spark master, if spark-submit does not give one"
        )
        return subparser

    job = add_command("job", _run_job, JOBS)
    job.add_argument(
        "--single-file",
        action="store_true",
        help="also write one CSV file in the template's order",
    )
    job.add_argument(
        "--trial",
        type=int,
        metavar="N",
        help="run on N training and N test devices with all their rows",
    )
    job.add_argument(
        "--category-file",
        help="the file of categories in the input folder; it need not have 'game'",
    )
    add_command("query", _run_query, find_queries())
    stream = add_command("stream", _run_stream, STREAMS)
    stream.add_argument(
        "--inbox", required=True, help="the folder in which new files arrive"
    )
    stream.add_argument(
        "--every", help="keep running at this interval, such as '5 minutes'"
    )
    merge = add_command("merge-phones", _merge_phones)
    merge.add_argument("--files", required=True, help="the delivered file or folder")
    merge.add_argument(
        "--delivery",
        required=True,
        help="the delivery's name; a name is merged only once",
    )
    rescore = add_command("rescore", _rescore)
    rescore.add_argument("--phone-files", help="the delivered phone file or folder")
    rescore.add_argument("--event-files", help="the delivered event file or folder")
    rescore.add_argument(
        "--delivery",
        required=True,
        help="the delivery's name; a name is applied only once",
    )
    return parser


def main(argv: Sequence[str] | None = None) -> None:
    """Run a subcommand and print its output path."""
    arguments = _build_parser().parse_args(argv)
    logging.basicConfig(format="%(asctime)s %(message)s")
    logging.getLogger("cohortkit").setLevel(logging.INFO)
    print(
        arguments.run(
            build_session(f"cohortkit {arguments.command}", arguments.master), arguments
        )
    )
