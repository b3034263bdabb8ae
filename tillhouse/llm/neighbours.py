"""Pair each document with the next in descending id order, using one distributed shuffle."""

import json
from collections.abc import Callable

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    col,
    desc,
    explode,
    from_json,
    get,
    lag,
    lit,
    struct,
    when,
)

from tillhouse.llm.documents import select_id_and_text
from tillhouse.operators.joins import get_shuffle_partitions

SAMPLED_IDS_PER_PARTITION = 50


def with_next_document(
    docs: DataFrame, add_features: Callable[[DataFrame], DataFrame]
) -> DataFrame:
    """Return ``doc_id``, ``text``, the ``add_features`` columns, and a ``next`` struct of the same.

    ``next`` is the document with the next lower id. The lowest id wraps around to the highest, so
    a single document is paired with itself. Null ids sort first, duplicate ids are ordered by
    text, and null text is treated as empty.

    Documents are range-partitioned on sampled ids to avoid a single-partition window. The document
    at each upper bound is replicated to the start of the following partition, where it is only
    used as a neighbour.
    """
    texts = select_id_and_text(docs)
    bounds = _sample_partition_bounds(texts)
    bounds_array = from_json(lit(json.dumps(bounds)), "array<bigint>")
    is_upper_bound = col("doc_id").eqNullSafe(bounds_array[col("home")])
    replica_flags = when(is_upper_bound, lit([0, 1])).otherwise(lit([0]))
    partitioned = (
        texts.withColumn("home", _count_below(bounds_array, len(bounds), col("doc_id")))
        .withColumn("guest", explode(replica_flags))
        .withColumn("slice", ((col("home") + col("guest")) % len(bounds)).cast("int"))
        .repartitionById(len(bounds), "slice")
    )
    enriched = add_features(partitioned)
    output_cols = [
        name for name in enriched.columns if name not in ("home", "guest", "slice")
    ]
    window = Window.partitionBy("slice").orderBy(desc("guest"), "doc_id", "text")
    paired = enriched.withColumn("next", lag(struct(*output_cols)).over(window))
    return paired.filter(col("guest") == 0).select(*output_cols, "next")


def _sample_partition_bounds(texts: DataFrame) -> list[int | None]:
    """Sample sorted ids as upper bounds, about one per shuffle partition, ending with the max id."""
    count, max_id = texts.agg(F.count("doc_id"), F.max("doc_id")).first()
    sample_size = get_shuffle_partitions(texts.sparkSession) * SAMPLED_IDS_PER_PARTITION
    candidates = texts.select("doc_id").filter(col("doc_id") < lit(max_id))
    sample = candidates.sample(sample_size / max(count, sample_size), seed=0).collect()
    sampled_ids = sorted({row.doc_id for row in sample})
    return [
        *sampled_ids[SAMPLED_IDS_PER_PARTITION - 1 :: SAMPLED_IDS_PER_PARTITION],
        max_id,
    ]


def _count_below(sorted_array: Column, size: int, value: Column) -> Column:
    """Count the elements of a sorted array that are less than ``value``, using binary search."""
    steps = lit([1 << bit for bit in reversed(range(size.bit_length()))])

    def advance(acc: Column, step: Column) -> Column:
        return when(get(sorted_array, acc + step - 1) < value, acc + step).otherwise(
            acc
        )

    return aggregate(steps, lit(0), advance)
