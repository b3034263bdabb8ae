"""Reprocess rows that were quarantined for a date format that is now accepted."""

from collections.abc import Sequence
from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, least, lit, when

from tillhouse.operators import cleaning
from tillhouse.operators.cleaning import REJECTION_COL
from tillhouse.operators.joins import filter_by_keys, lookup
from tillhouse.runtime import materialize
from tillhouse.schemas import CUSTOMERS, SOURCE_ORDER, Dataset
from tillhouse.sources.layer import Layer

_ACCEPTED_OUTCOMES = ("inserted", "replaced")


def replay_bad_dates(
    bronze: Layer,
    silver: Layer,
    dataset: Dataset,
    date_formats: Sequence[str],
    as_of: datetime,
) -> DataFrame:
    """Revalidate quarantined ``bad_date`` rows and update the quarantine and silver tables.

    Both tables end up as if cleaning had accepted ``date_formats`` from the start. Only rows that
    move between them are looked up in bronze, to recover their extra columns or raw values.
    Superseded rows are quarantined before they are removed from silver, and their replacements
    are removed from quarantine last, so an interrupted replay is safe to retry.

    :return: ``dataset``, ``src_ord``, ``row_key``, ``date`` and ``outcome`` for each replayed row.
        The outcome is the rule it still violates, ``duplicate``, ``replaced`` or ``inserted``.
    """
    table = dataset.quarantine_table
    schema = dataset.quarantine_schema
    stored = silver.read_for_change(dataset.silver_table, dataset.silver_schema)
    bad_date_df = silver.read_for_change(table, schema).filter(
        col("reason") == "bad_date"
    )

    def revalidate(df: DataFrame) -> DataFrame:
        normalized_df = cleaning.with_iso_dates(df, dataset, date_formats)
        if dataset is CUSTOMERS:
            return cleaning.screen_customers(normalized_df, as_of)
        return cleaning.screen_purchases(normalized_df, as_of, cutoff=None)

    outcomes = materialize(
        _classify_replayed_rows(revalidate(bad_date_df), stored, dataset), "verdicts"
    )
    report = outcomes.withColumnRenamed(dataset.key, "row_key").select(
        lit(dataset.name).alias("dataset"), SOURCE_ORDER, "row_key", "date", "outcome"
    )
    if outcomes.filter(col("outcome") != "bad_date").isEmpty():
        return report

    raw_df = cleaning.with_all_fields(bronze.read(dataset.bronze_table), dataset)
    accepted_df = outcomes.filter(col("outcome").isin(*_ACCEPTED_OUTCOMES))
    superseded_df = outcomes.filter(col("outcome") == "replaced").select(
        col("held_ord").alias(SOURCE_ORDER), "kept_ord"
    )
    quarantined_df = filter_by_keys(
        silver.read(table, schema).select(SOURCE_ORDER), superseded_df, SOURCE_ORDER
    )
    duplicates = filter_by_keys(
        raw_df.select(*dataset.raw_schema.names), superseded_df, SOURCE_ORDER
    )
    duplicates = duplicates.join(superseded_df, SOURCE_ORDER).join(
        quarantined_df, SOURCE_ORDER, "left_anti"
    )
    silver.append(
        table, duplicates.withColumn("reason", lit("duplicate")).select(*schema.names)
    )

    accepted_raw_df = cleaning.with_extra_columns(
        filter_by_keys(raw_df, accepted_df, SOURCE_ORDER), dataset
    )
    unchanged_df = filter_by_keys(stored, accepted_df, dataset.key, "left_anti")
    recovered_df = cleaning.filter_valid_rows(revalidate(accepted_raw_df))
    silver.write(
        dataset.silver_table,
        unchanged_df.unionByName(recovered_df, allowMissingColumns=True),
    )
    silver.update(
        table, schema, lambda df: _rebuild_quarantine(df, outcomes, accepted_df)
    )
    return report


def _classify_replayed_rows(
    validated_df: DataFrame, stored: DataFrame, dataset: Dataset
) -> DataFrame:
    """Determine the ``outcome`` of each replayed row.

    ``held_ord`` identifies the existing silver row for its key, and ``kept_ord`` the row to keep.
    """
    key = dataset.key
    row_ord = col(SOURCE_ORDER)
    stored_ord = col("held_ord")
    replayed_df = validated_df.select(
        row_ord, key, col(dataset.day).alias("date"), REJECTION_COL
    )
    replayed_df = materialize(replayed_df, "replayed")
    valid_df = cleaning.filter_valid_rows(replayed_df)
    dedup_candidates = (
        valid_df.groupBy(key)
        .agg(F.min(row_ord).alias("first_ord"))
        .join(
            filter_by_keys(
                stored.select(key, row_ord.alias("held_ord")), valid_df, key
            ),
            key,
            "left",
        )
    )
    kept_ord = least("first_ord", stored_ord)
    dedup_outcome = (
        when(row_ord > kept_ord, "duplicate")
        .when(stored_ord > row_ord, "replaced")
        .otherwise("inserted")
    )
    return lookup(replayed_df, dedup_candidates, key, spread_by=SOURCE_ORDER).select(
        row_ord,
        key,
        "date",
        coalesce(REJECTION_COL, dedup_outcome).alias("outcome"),
        stored_ord,
        when(col(REJECTION_COL).isNull(), kept_ord).alias("kept_ord"),
    )


def _rebuild_quarantine(
    quarantine: DataFrame, outcomes: DataFrame, accepted_df: DataFrame
) -> DataFrame:
    """Drop accepted rows, update rejection reasons and point duplicates to the retained row."""
    updates = outcomes.select(
        SOURCE_ORDER, "outcome", col("kept_ord").alias("own_kept_ord")
    )
    superseded_df = filter_by_keys(
        quarantine.select(SOURCE_ORDER, "kept_ord"), accepted_df, "kept_ord"
    )
    successors = superseded_df.toDF("kept_ord", "successor")
    return (
        lookup(quarantine, successors, "kept_ord", spread_by=SOURCE_ORDER)
        .join(updates, SOURCE_ORDER, "left")
        .withColumn("reason", coalesce("outcome", "reason"))
        .withColumn("kept_ord", coalesce("own_kept_ord", "successor", "kept_ord"))
        .filter(~col("reason").isin(*_ACCEPTED_OUTCOMES))
        .select(*quarantine.columns)
    )
