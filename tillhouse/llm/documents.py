"""Shared helpers for normalizing and deduplicating document tables."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql.functions import (
    coalesce,
    col,
    desc,
    lit,
    make_valid_utf8,
    row_number,
    struct,
    to_json,
)

from tillhouse.operators.columns import make_unique_name


def normalized_text(column_name: str = "text") -> Column:
    """Cast a column to string, replacing null with an empty string and bad UTF-8 with U+FFFD."""
    return make_valid_utf8(coalesce(col(column_name).cast("string"), lit("")))


def select_id_and_text(docs: DataFrame) -> DataFrame:
    return docs.select(col("doc_id").cast("bigint"), normalized_text().alias("text"))


def deduplicate_by_id(docs: DataFrame) -> DataFrame:
    """Keep the row whose text sorts last for each ``doc_id``. Rows with a null id are all kept.

    Checks for duplicate ids first to avoid shuffling the texts when all ids are unique.
    """
    docs_with_id = docs.filter(col("doc_id").isNotNull())
    if docs_with_id.groupBy("doc_id").count().filter(col("count") > 1).count() == 0:
        return docs
    rank_col = make_unique_name("place", docs.columns, "_")
    window = Window.partitionBy("doc_id").orderBy(desc("text"), to_json(struct("*")))
    deduped = docs_with_id.withColumn(rank_col, row_number().over(window)).filter(
        col(rank_col) == 1
    )
    return deduped.drop(rank_col).union(docs.filter(col("doc_id").isNull()))
