"""Silver stage: clean the bronze tables, write the results and reconcile row counts."""

import logging
from collections.abc import Iterable, Sequence
from datetime import datetime

from pyspark.sql import DataFrame, Observation
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, lit

from tillhouse.functions.rules import OUTLIER_FACTOR, OUTLIER_QUANTILE, is_within_cutoff
from tillhouse.operators import cleaning
from tillhouse.operators.quality import CLEANING_REPORT_SCHEMA, build_quarantine
from tillhouse.operators.quantiles import OrderStatistics
from tillhouse.runtime import run_parallel_by_name, utc_now, create_small_df
from tillhouse.schemas import DATASETS, Dataset
from tillhouse.sources.layer import Layer

logger = logging.getLogger(__name__)


def run_silver(
    bronze: Layer,
    silver: Layer,
    as_of: datetime | None = None,
    kinds: Iterable[str] = DATASETS,
    date_formats: Sequence[str] = (),
) -> DataFrame:
    """Overwrite the silver tables and return a cleaning report with one row per table.

    :param as_of: the reference time for date validation; defaults to now.
    :param kinds: the datasets to process. ``clients`` and ``achats`` are cleaned with their own
        rules. Any other name refers to a bronze table that is copied unchanged.
    :param date_formats: fallback formats tried in order on non-ISO dates, such as ``dd/MM/yyyy``.
    """

    def read_bronze(name: str) -> DataFrame:
        if name not in DATASETS:
            return bronze.read(name)
        dataset = DATASETS[name]
        return cleaning.with_iso_dates(
            bronze.read(dataset.bronze_table), dataset, date_formats
        )

    as_of, raw_dfs = as_of or utc_now(), {name: read_bronze(name) for name in kinds}
    report = run_parallel_by_name(
        silver.spark,
        raw_dfs,
        lambda name: _process_dataset(name, raw_dfs[name], silver, as_of),
    )
    return create_small_df(silver.spark, report.values(), CLEANING_REPORT_SCHEMA)


def _process_dataset(
    name: str, raw_df: DataFrame, silver: Layer, as_of: datetime
) -> dict[str, str | int]:
    raw_count = raw_df.count()
    if name in DATASETS:
        valid_count, final_count = store_cleaned(raw_df, DATASETS[name], silver, as_of)
    else:
        silver.write(name, raw_df)
        valid_count = final_count = raw_count
    counts = (
        name,
        raw_count,
        raw_count - valid_count,
        valid_count,
        valid_count - final_count,
        final_count,
    )
    logger.info("%s: %d rows, %d invalid, %d valid, %d duplicates, %d stored", *counts)
    return dict(zip(CLEANING_REPORT_SCHEMA.names, counts))


def store_cleaned(
    raw_df: DataFrame, dataset: Dataset, silver: Layer, as_of: datetime
) -> tuple[int, int]:
    """Validate, deduplicate and write one table, and return its valid and written row counts.

    The counts are observed during the write to avoid another pass. They are collected in the
    result stage, the only stage in which Spark counts each task exactly once even if it is rerun.
    """
    validated_df = cleaning.validate_rows(
        cleaning.with_extra_columns(raw_df, dataset), dataset, as_of
    )
    observation = Observation()
    deduped_df = cleaning.deduplicate_with_counts(
        cleaning.filter_valid_rows(validated_df), dataset.key
    ).observe(observation, F.sum("copies").alias("valid"), count("*").alias("final"))
    silver.write(dataset.silver_table, deduped_df.select("first.*"))
    return observation.get["valid"] or 0, observation.get["final"]


def read_silver(silver: Layer, dataset: Dataset) -> DataFrame:
    """Read a silver table, including its extra columns."""
    return silver.read(dataset.silver_table, dataset.silver_schema)


def store_quarantine(
    bronze: Layer,
    silver: Layer,
    dataset: Dataset,
    as_of: datetime,
    date_formats: Sequence[str] = (),
) -> DataFrame:
    """Overwrite the quarantine table with the rows rejected by cleaning, and return it."""
    rejected_df = build_quarantine(
        bronze.read(dataset.bronze_table), dataset, as_of, date_formats
    )
    return silver.write(dataset.quarantine_table, rejected_df)


def store_within_estimated_cutoff(
    raw_df: DataFrame, silver: Layer, rank_error: float = 0.001
) -> DataFrame:
    """Apply only the outlier rule to bronze purchases, using an approximate percentile.

    Rows that pass are written to ``achats_within_cutoff``.

    :return: a single row with the percentile estimate, the applied cutoff and exact row counts.
    """
    eligible_df = cleaning.get_outlier_rule_input(raw_df)
    (estimate,) = OrderStatistics(eligible_df, "montant").quantiles(
        [OUTLIER_QUANTILE], rank_error
    )
    cutoff = None if estimate is None else OUTLIER_FACTOR * estimate
    observation = Observation()
    observed_df = eligible_df.observe(observation, count("*").alias("rows"))
    filtered_df = silver.write(
        "achats_within_cutoff",
        observed_df.filter(is_within_cutoff(col("montant"), cutoff)),
    )
    input_count = lit(observation.get["rows"]).cast("bigint")
    return filtered_df.agg(
        input_count.alias("nb_rows"),
        lit(estimate).cast("double").alias("p99"),
        lit(cutoff).cast("double").alias("cutoff"),
        count("*").alias("nb_kept"),
        (input_count - count("*")).alias("nb_dropped"),
    )
