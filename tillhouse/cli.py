"""The command line: one command per job."""

import argparse
import logging
from argparse import Namespace
from collections.abc import Callable, Sequence
from dataclasses import replace
from datetime import UTC, datetime
from itertools import zip_longest

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from tillhouse.functions.parsing import validate_date_format
from tillhouse.operators.cleaning import compute_outlier_cutoff
from tillhouse.operators.columns import MissingColumnError
from tillhouse.operators.csv_records import audit_files
from tillhouse.operators.paging import PAGE_SIZE, get_published_page
from tillhouse.plans.bronze import (
    union_landed_records,
    count_records_per_file,
    run_bronze,
)
from tillhouse.plans.dashboard import store_panels
from tillhouse.plans.end_to_end import STAGES, StageError, run_all
from tillhouse.plans.export import export_panels
from tillhouse.plans.gold import query_gold, compute_control_totals, run_gold
from tillhouse.plans.incremental import apply_delivery
from tillhouse.plans.monitoring import check_collection, check_freshness
from tillhouse.plans.publish import PublishingError, load_published, run_publish
from tillhouse.plans.replay import replay_bad_dates
from tillhouse.plans.silver import read_silver, run_silver, store_quarantine
from tillhouse.queries.catalog import QUERIES, run_query
from tillhouse.runtime import utc_now
from tillhouse.schemas import (
    CUSTOMERS,
    DATASETS,
    DEFAULT_PREFIX,
    GOLD_SCHEMAS,
    PURCHASES,
    REFRESH_LOG_SCHEMA,
)
from tillhouse.session import build_session
from tillhouse.sources import synthetic
from tillhouse.sources.connector import Connector
from tillhouse.sources.csv_folder import read_lines
from tillhouse.sources.formats import write_table
from tillhouse.sources.lake import Lake
from tillhouse.sources.layer import FORMATS, Layer
from tillhouse.sources.serving import ConnectorStore, FolderStore
from tillhouse.streaming import ingest, summaries
from tillhouse.streaming.facts import FactTable
from tillhouse.streaming.job import StreamingJob, read_parquet_stream

logger = logging.getLogger(__name__)

Command = Callable[[SparkSession, Namespace], DataFrame | None]

# What wrong arguments or missing inputs lead to. These get a message instead of a traceback.
EXPECTED_ERRORS = (
    AnalysisException,
    FileExistsError,
    FileNotFoundError,
    MissingColumnError,
    PublishingError,
    StageError,
)
# The streaming jobs that read Parquet files, with the schema of each of their inputs.
STREAM_INPUTS = {
    "silver_clients": [CUSTOMERS.raw_schema],
    "silver_achats": [PURCHASES.raw_schema],
    "fact_achats": [PURCHASES.silver_schema, CUSTOMERS.silver_schema],
    "kpis": [PURCHASES.silver_schema],
    "agg_jour": [PURCHASES.silver_schema],
    "ca_par_pays": [PURCHASES.silver_schema],
    "latest_refresh": [REFRESH_LOG_SCHEMA],
}


def generate(spark: SparkSession, args: Namespace) -> None:
    """Write made-up customer and purchase files."""
    synthetic.write_sample_data(
        spark,
        args.source,
        _resolve_as_of(args).date(),
        args.customers,
        args.mean_purchases,
        args.seed,
    )


def audit(spark: SparkSession, args: Namespace) -> DataFrame:
    """Check the header and the records of every source file."""
    return audit_files(read_lines(spark, args.source, args.multiline))


def run(spark: SparkSession, args: Namespace) -> DataFrame:
    """Run all stages, from the source files to the published collections."""
    lake = _build_lake(spark, args)
    return run_all(
        args.source, lake, args.as_of, args.start_at, args.date_format, args.multiline
    )


def bronze(spark: SparkSession, args: Namespace) -> DataFrame:
    """Land the source files as text."""
    tables = run_bronze(args.source, _build_lake(spark, args).bronze, args.multiline)
    return count_records_per_file(union_landed_records(tables))


def silver(spark: SparkSession, args: Namespace) -> DataFrame:
    """Validate, type and deduplicate the bronze tables."""
    lake = _build_lake(spark, args)
    return run_silver(
        lake.bronze, lake.silver, args.as_of, date_formats=args.date_format
    )


def quarantine(spark: SparkSession, args: Namespace) -> DataFrame:
    """Store the rows that cleaning removes, and count them by reason."""
    lake = _build_lake(spark, args)
    dataset = DATASETS[args.dataset]
    removed = store_quarantine(
        lake.bronze, lake.silver, dataset, _resolve_as_of(args), args.date_format
    )
    return removed.groupBy("reason").count()


def replay(spark: SparkSession, args: Namespace) -> DataFrame:
    """Bring quarantined rows whose dates are in a further format back into silver."""
    lake = _build_lake(spark, args)
    dataset = DATASETS[args.dataset]
    judged = replay_bad_dates(
        lake.bronze, lake.silver, dataset, args.date_format, _resolve_as_of(args)
    )
    return judged.groupBy("outcome").count()


def gold(spark: SparkSession, args: Namespace) -> DataFrame:
    """Build the star schema and the revenue summaries."""
    lake = _build_lake(spark, args)
    return compute_control_totals(run_gold(lake.silver, lake.gold))


def publish(spark: SparkSession, args: Namespace) -> DataFrame:
    """Replace the published collections by the gold tables."""
    lake = _build_lake(spark, args)
    return run_publish(lake.gold, lake.store)


def merge(spark: SparkSession, args: Namespace) -> DataFrame:
    """Fold a new delivery into silver, gold and the published collections."""
    lake = _build_lake(spark, args)
    return apply_delivery(
        args.source, lake, args.as_of, args.date_format, args.multiline
    )


def freshness(spark: SparkSession, args: Namespace) -> DataFrame:
    """Report the size and the age of one collection, or of the monitored ones, freshest first."""
    store = _build_lake(spark, args).store
    if args.table:
        return check_collection(store, args.table, args.as_of)
    return check_freshness(store, args.as_of).orderBy("refresh_time_seconds")


def read(spark: SparkSession, args: Namespace) -> DataFrame:
    """Read a published table. The fact table comes a page at a time."""
    documents = _build_lake(spark, args).store.documents(args.table)
    if args.table == "fact_achats":
        return get_published_page(documents, args.skip, args.limit)
    return load_published(documents, args.table, args.prefix)


def dashboard(spark: SparkSession, args: Namespace) -> DataFrame:
    """Store the product and amount panels, computed from the published facts."""
    documents = _build_lake(spark, args).store.documents("fact_achats")
    facts = load_published(documents, "fact_achats", args.prefix)
    panels = store_panels(facts, Layer(spark, f"{args.lake}/dashboard", args.format))
    return panels["products"].orderBy("rang")


def export(spark: SparkSession, args: Namespace) -> DataFrame:
    """Export the product, country, trend and indicator tables under their display headings."""
    exports = Layer(spark, f"{args.lake}/exports", args.format)
    return export_panels(_build_lake(spark, args).store, exports)["kpis"]


def sql(spark: SparkSession, args: Namespace) -> DataFrame:
    """Answer a Spark SQL query over the gold tables."""
    return query_gold(_build_lake(spark, args).gold, args.question)


def watch(spark: SparkSession, args: Namespace) -> DataFrame:
    """Land source files as they arrive, each exactly once."""
    job = ingest.BronzeIngest(spark, _build_lake(spark, args).bronze.root)
    job.watch(args.source, args.every)
    return count_records_per_file(job.read())


def stream(spark: SparkSession, args: Namespace) -> DataFrame:
    """Keep a table current from the Parquet files that arrive in a folder."""
    schemas = STREAM_INPUTS[args.table]
    if len(args.inbox) != len(schemas):
        raise SystemExit(f"{args.table} takes {len(schemas)} inbox folders")
    extras = [
        StructType.fromDDL(columns) if columns else [] for columns in args.extra_columns
    ]
    schemas = [
        StructType([*a, *b]) for a, b in zip_longest(schemas, extras, fillvalue=[])
    ]
    job = _create_streaming_job(
        args.table, _build_lake(spark, args), f"{args.lake}/streams/{args.table}"
    )
    inputs = (
        read_parquet_stream(spark, inbox, schema)
        for inbox, schema in zip(args.inbox, schemas)
    )
    job.start(*inputs, every=args.every).awaitTermination()
    return job.read()


def query(spark: SparkSession, args: Namespace) -> DataFrame:
    """Run a named query over a snapshot folder, or a report over a silver layer."""
    return run_query(args.name, spark, args.folder, _resolve_as_of(args))


def _resolve_as_of(args: Namespace) -> datetime:
    return args.as_of or utc_now()


def _build_lake(spark: SparkSession, args: Namespace) -> Lake:
    lake = Lake.at(spark, args.lake, args.format, args.prefix)
    if args.sink:
        connector = Connector(spark, args.sink, dict(args.sink_option))
        return replace(lake, store=ConnectorStore(connector, args.prefix))
    if args.store:
        return replace(lake, store=FolderStore(spark, args.store, args.prefix))
    return lake


def _create_streaming_job(table: str, lake: Lake, folder: str) -> StreamingJob:
    spark = lake.silver.spark
    if table == "silver_achats":
        cutoff = compute_outlier_cutoff(read_silver(lake.silver, PURCHASES))
        return ingest.SilverTable.of_purchases(spark, folder, cutoff)
    if table == "ca_par_pays":
        return summaries.CountryRevenue(
            spark, folder, read_silver(lake.silver, CUSTOMERS)
        )
    self_contained = {
        "silver_clients": ingest.SilverTable.of_customers,
        "fact_achats": FactTable,
        "kpis": summaries.HeadlineIndicators,
        "agg_jour": summaries.DailyRollup,
        "latest_refresh": summaries.LatestExports,
    }
    return self_contained[table](spark, folder)


def utc_time(text: str) -> datetime:
    moment = datetime.fromisoformat(text)
    return moment.astimezone(UTC).replace(tzinfo=None) if moment.tzinfo else moment


def date_format(text: str) -> str:
    try:
        return validate_date_format(text)
    except ValueError as error:
        raise argparse.ArgumentTypeError(str(error)) from error


def row_count(text: str) -> int:
    if not text.isdecimal():
        raise argparse.ArgumentTypeError(f"{text!r} is not a number of rows")
    return int(text)


def build_parser() -> argparse.ArgumentParser:
    common = argparse.ArgumentParser(add_help=False)
    common.add_argument("--master", help="a Spark master, such as local[8]")
    common.add_argument(
        "--output", help="write the result to this new path (.csv or Parquet)"
    )
    common.add_argument(
        "--rows", type=row_count, default=50, help="how many to print otherwise"
    )
    lake = argparse.ArgumentParser(add_help=False)
    lake.add_argument(
        "--lake", required=True, help="the root folder or URI of the lake"
    )
    lake.add_argument(
        "--format", choices=FORMATS, default="parquet", help="of silver and gold"
    )
    lake.add_argument(
        "--prefix", default=DEFAULT_PREFIX, help="of the published collections"
    )
    lake.add_argument(
        "--store", help="where the JSON collections lie, if not within the lake"
    )
    lake.add_argument(
        "--sink", help="a Spark data source to publish to, in place of JSON folders"
    )
    lake.add_argument(
        "--sink-option",
        nargs=2,
        action="append",
        default=[],
        metavar=("KEY", "VALUE"),
        help="an option of that source; {collection} stands for a collection's name",
    )
    source = argparse.ArgumentParser(add_help=False)
    source.add_argument("--source", required=True, help="the folder of CSV files")
    dialect = argparse.ArgumentParser(add_help=False)
    dialect.add_argument(
        "--multiline", action="store_true", help="quoted fields may span lines"
    )
    dates = argparse.ArgumentParser(add_help=False)
    dates.add_argument(
        "--date-format",
        type=date_format,
        action="append",
        default=[],
        help="a format to accept besides ISO, such as dd/MM/yyyy; the first that fits counts",
    )
    clock = argparse.ArgumentParser(add_help=False)
    clock.add_argument(
        "--as-of", type=utc_time, help="an ISO time to use for now; UTC by default"
    )
    trigger = argparse.ArgumentParser(add_help=False)
    trigger.add_argument(
        "--every", help="keep running, with a batch every '1 minute' or so"
    )

    parser = argparse.ArgumentParser(
        prog="tillhouse", description="A retail lakehouse on PySpark."
    )
    commands = parser.add_subparsers(required=True, metavar="command")

    def add(
        command: Command, *options: argparse.ArgumentParser
    ) -> argparse.ArgumentParser:
        about = {"help": command.__doc__, "description": command.__doc__}
        added = commands.add_parser(
            command.__name__, parents=[*options, common], **about
        )
        added.set_defaults(command=command)
        return added

    generating = add(generate, source, clock)
    generating.add_argument(
        "--customers", type=row_count, default=synthetic.DEFAULT_CUSTOMER_COUNT
    )
    generating.add_argument(
        "--mean-purchases", type=float, default=synthetic.DEFAULT_MEAN_PURCHASES
    )
    generating.add_argument("--seed", type=int, default=synthetic.DEFAULT_SEED)
    add(audit, source, dialect)
    running = add(run, lake, dialect, dates, clock)
    running.add_argument(
        "--source", help="the folder of CSV files; not needed for a restart"
    )
    running.add_argument("--start-at", choices=STAGES, default=STAGES[0])
    add(bronze, source, lake, dialect)
    add(silver, lake, dates, clock)
    add(quarantine, lake, dates, clock).add_argument("dataset", choices=DATASETS)
    add(replay, lake, dates, clock).add_argument("dataset", choices=DATASETS)
    add(gold, lake)
    add(publish, lake)
    add(merge, source, lake, dialect, dates, clock)
    add(freshness, lake, clock).add_argument(
        "table", nargs="?", help="any name under the prefix"
    )
    reading = add(read, lake)
    reading.add_argument("table", choices=GOLD_SCHEMAS)
    reading.add_argument("--skip", type=row_count, default=0)
    reading.add_argument(
        "--limit", type=row_count, default=PAGE_SIZE, help="0 means no limit"
    )
    add(dashboard, lake)
    add(export, lake)
    add(sql, lake).add_argument("question")
    add(watch, source, lake, trigger)
    streaming = add(stream, lake, trigger)
    streaming.add_argument("table", choices=STREAM_INPUTS)
    streaming.add_argument(
        "inbox", nargs="+", help="fact_achats takes purchases, then customers"
    )
    streaming.add_argument(
        "--extra-columns",
        action="append",
        default=[],
        help="further columns to keep, such as 'note string'; give it once per inbox",
    )
    querying = add(query, clock)
    querying.add_argument(
        "name", choices=QUERIES, metavar="name", help=", ".join(QUERIES)
    )
    querying.add_argument("folder")
    return parser


def main(argv: Sequence[str] | None = None) -> int:
    """Run one command, and return the exit status."""
    args = build_parser().parse_args(argv)
    logging.basicConfig(format="%(asctime)s %(levelname)s %(message)s")
    logging.getLogger("tillhouse").setLevel(logging.INFO)
    try:
        result = args.command(build_session(args.master), args)
        if result is not None and args.output:
            write_table(result, args.output, mode="errorifexists")
        elif result is not None:
            result.show(args.rows, truncate=60)
    except EXPECTED_ERRORS as error:
        logger.error("%s", error)
        return 1
    return 0
