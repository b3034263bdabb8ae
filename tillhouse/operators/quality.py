"""Data quality reports for raw deliveries: rejected rows, duplicates and column profiles."""

from collections.abc import Mapping, Sequence
from datetime import datetime
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    coalesce,
    col,
    count,
    count_distinct,
    datediff,
    length,
    lit,
    min_by,
    struct,
    when,
)

from tillhouse.functions.parsing import null_if_missing, parse_field, parse_key
from tillhouse.operators.cleaning import (
    REJECTION_COL,
    validate_rows,
    filter_valid_rows,
    with_all_fields,
    with_iso_dates,
)
from tillhouse.operators.columns import require_columns
from tillhouse.operators.joins import lookup
from tillhouse.runtime import materialize, create_small_df
from tillhouse.schemas import BIGINT, DATASETS, SOURCE_ORDER, STRING, Dataset, table

CLEANING_REPORT_SCHEMA = table(
    dataset=STRING,
    nb_initial=BIGINT,
    nb_invalid=BIGINT,
    nb_valid=BIGINT,
    nb_duplicates=BIGINT,
    nb_final=BIGINT,
)


def build_cleaning_report(
    raw_df: DataFrame, dataset: Dataset, as_of: datetime
) -> DataFrame:
    """Count the rows that cleaning would reject, deduplicate and keep, as a one-row dry-run report."""
    valid_key = when(col(REJECTION_COL).isNull(), col(dataset.key))
    initial_count = count("*")
    valid_count = count(valid_key)
    final_count = count_distinct(valid_key)
    counts = validate_rows(raw_df, dataset, as_of).select(
        lit(dataset.name),
        initial_count,
        initial_count - valid_count,
        valid_count,
        valid_count - final_count,
        final_count,
    )
    return counts.toDF(*CLEANING_REPORT_SCHEMA.names)


def build_quarantine(
    raw_df: DataFrame,
    dataset: Dataset,
    as_of: datetime,
    date_formats: Sequence[str] = (),
) -> DataFrame:
    """Return every row that cleaning removes, with its raw values and the rejection ``reason``.

    A valid row that repeats a key is marked ``duplicate``, and ``kept_ord`` references the row
    retained in silver. The lookup table for this contains only duplicated keys.
    """
    raw_df = with_all_fields(raw_df, dataset).select(SOURCE_ORDER, *dataset.fields)
    delivered_df = raw_df.withColumn("delivered", struct(*dataset.fields))
    validated_df = validate_rows(
        with_iso_dates(delivered_df, dataset, date_formats), dataset, as_of
    )
    duplicate_keys = (
        filter_valid_rows(validated_df)
        .groupBy(dataset.key)
        .agg(F.min(SOURCE_ORDER).alias("first_ord"), count("*").alias("copies"))
        .filter(col("copies") > 1)
        .drop("copies")
    )
    joined_df = lookup(
        validated_df,
        materialize(duplicate_keys, "repeated-keys"),
        dataset.key,
        spread_by=SOURCE_ORDER,
        sample_from=raw_df.select(parse_key(col(dataset.key)).alias(dataset.key)),
    )
    is_rejected = col(REJECTION_COL).isNotNull()
    return joined_df.filter(
        is_rejected | (col(SOURCE_ORDER) > col("first_ord"))
    ).select(
        SOURCE_ORDER,
        "delivered.*",
        coalesce(REJECTION_COL, lit("duplicate")).alias("reason"),
        when(~is_rejected, col("first_ord")).alias("kept_ord"),
    )


def find_duplicate_purchase_keys(valid_purchases: DataFrame) -> DataFrame:
    """Return the keys shared by multiple valid purchases.

    ``nb_versions`` is 1 for exact duplicates and higher if the rows differ after type conversion.
    ``montant_dropped`` is the revenue removed by deduplication.
    """
    versions = valid_purchases.groupBy(
        "id_achat", "id_client", "date_achat", "montant", "produit"
    ).agg(F.min(SOURCE_ORDER).alias("first_ord"), count("*").alias("copies"))
    total_amount = F.sum(col("montant") * col("copies"))
    return (
        versions.groupBy("id_achat")
        .agg(
            F.min("first_ord").alias("kept_ord"),
            (F.sum("copies") - 1).alias("nb_duplicates"),
            count("*").alias("nb_versions"),
            (total_amount - min_by("montant", "first_ord")).alias("montant_dropped"),
        )
        .filter(col("nb_duplicates") > 0)
    )


def find_duplicate_sales(purchases: DataFrame) -> DataFrame:
    """Find silver purchases with the same customer, date, amount and product but different keys.

    Key-based deduplication misses sales that a POS terminal resends under a new key. Each group
    reports its lowest key, and ``ca_en_double`` is the revenue of the remaining rows. These are
    only potential duplicates: an active customer may legitimately buy the same item twice in a day.
    """
    return (
        purchases.groupBy("id_client", "date_achat", "montant", "produit")
        .agg(
            F.min("id_achat").alias("premier_id_achat"),
            count("*").alias("nb_achats"),
            ((count("*") - 1) * col("montant")).alias("ca_en_double"),
        )
        .filter(col("nb_achats") > 1)
    )


def summarize_delivery_quality(
    raw_df: DataFrame, dataset: Dataset, as_of: datetime
) -> DataFrame:
    """Count rows per delivery and ``outcome``, which is ``valid`` or the failed validation rule.

    Delays are the days between a row's event date and its delivery, ignoring unparseable dates.
    A spike in a rejection reason or in the delay identifies the week of a faulty export.
    """
    require_columns(raw_df, ["received_on"], dataset.bronze_table)
    delay_days = datediff("received_on", dataset.day)
    outcome = coalesce(REJECTION_COL, lit("valid")).alias("outcome")
    return (
        validate_rows(raw_df, dataset, as_of)
        .groupBy(lit(dataset.name).alias("dataset"), "received_on", outcome)
        .agg(
            count("*").alias("nb_rows"),
            avg(delay_days).alias("avg_delay_days"),
            F.max(delay_days).alias("max_delay_days"),
        )
    )


def profile_columns(raw_tables: Mapping[str, DataFrame]) -> DataFrame:
    """Compute missing, unparseable and distinct value counts and the maximum length per dataset
    and column. ``raw_tables`` maps dataset names to bronze tables."""
    profiles = (
        _profile_dataset(raw_df, DATASETS[name]) for name, raw_df in raw_tables.items()
    )
    return reduce(DataFrame.unionByName, profiles)


def _profile_dataset(raw_df: DataFrame, dataset: Dataset) -> DataFrame:
    """Profile one dataset, grouping by raw value first so each distinct value is parsed once."""
    value_counts = (
        with_all_fields(raw_df, dataset)
        .unpivot([], list(dataset.fields), "column_name", "text")
        .groupBy("column_name", "text")
        .count()
    )
    zero_counts = create_small_df(
        raw_df.sparkSession,
        ({"column_name": name, "count": 0} for name in dataset.fields),
        table(column_name=STRING, text=STRING, count=BIGINT),
    )
    value = null_if_missing(col("text"))
    is_unparseable = value.isNotNull() & coalesce(
        *(
            when(
                col("column_name") == name,
                parse_field(col("text"), field_type).isNull(),
            )
            for name, field_type in dataset.fields.items()
        )
    )
    return (
        value_counts.unionByName(zero_counts)
        .groupBy(lit(dataset.name).alias("dataset"), "column_name")
        .agg(
            F.sum("count").alias("nb_rows"),
            F.sum(when(value.isNull(), col("count")).otherwise(0)).alias("nb_missing"),
            F.sum(when(is_unparseable, col("count")).otherwise(0)).alias(
                "nb_unreadable"
            ),
            count(value).alias("nb_distinct"),
            F.max(length(value)).alias("max_length"),
        )
    )
