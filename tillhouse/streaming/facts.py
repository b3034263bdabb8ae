"""Build the fact table from the purchase and customer streams."""

from functools import partial

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql.functions import col, collect_set, count, lit, struct, when

from tillhouse.operators.joins import filter_by_keys
from tillhouse.operators.star import build_fact_table
from tillhouse.runtime import run_in_parallel, materialize
from tillhouse.schemas import GOLD_SCHEMAS, LINEAGE_COLUMNS, PURCHASES, table
from tillhouse.streaming.job import StreamingJob
from tillhouse.streaming.tables import NUM_BUCKETS, BatchPartitionedTable, BucketedTable

_JOIN_KEY = "id_client"


class FactTable(StreamingJob):
    """Exposes each purchase immediately and backfills its customer columns when they arrive.

    Spark's stream-stream outer join cannot do this: it requires a watermark and withholds unmatched
    purchases until the watermark passes. Instead, unmatched purchases are buffered in a pending
    table and moved to the stored facts in the batch where their customer arrives. Customers and
    pending purchases are hashed into ``buckets`` by customer key, so each batch reads only the
    buckets for its own keys.

    Both inputs come from the silver layer, so they are already deduplicated. Extra columns are
    passed through.
    """

    output_mode = "append"

    def __init__(self, spark: SparkSession, folder: str, buckets: int = NUM_BUCKETS):
        super().__init__(spark, folder)
        create_table = partial(BucketedTable, spark, key=_JOIN_KEY, buckets=buckets)
        self._customers = create_table(
            f"{folder}/dim_clients", GOLD_SCHEMAS["dim_clients"]
        )
        self._waiting = create_table(f"{folder}/waiting", table(**PURCHASES.types))
        self._facts = BatchPartitionedTable(
            spark, f"{folder}/fact_achats", GOLD_SCHEMAS["fact_achats"], widens=True
        )

    def changes(self, purchases: DataFrame, customers: DataFrame) -> DataFrame:
        def wrap_in_struct(df: DataFrame, name: str) -> DataFrame:
            return df.drop(*LINEAGE_COLUMNS).select(struct("*").alias(name))

        return wrap_in_struct(purchases, "purchase").unionByName(
            wrap_in_struct(customers, "customer"), allowMissingColumns=True
        )

    def store(self, batch_df: DataFrame, batch_id: int) -> None:
        purchases_df = _extract_records(batch_df, "purchase")
        new_customers_df, purchase_count, purchase_buckets = self._first_pass(batch_df)
        new_customer_buckets = self._customers.buckets_of(new_customers_df)
        pending_df = _union_by_name(
            self._waiting.read(new_customer_buckets, before=batch_id), purchases_df
        )
        candidate_customers_df = self._customers.read(purchase_buckets, before=batch_id)
        existing_customers_df = filter_by_keys(
            candidate_customers_df, purchases_df, _JOIN_KEY, count=purchase_count
        )
        customers_df = materialize(
            _union_by_name(existing_customers_df, new_customers_df).withColumn(
                "_known", lit(True)
            ),
            "known",
        )
        facts_df = materialize(build_fact_table(pending_df, customers_df), "facts")

        unmatched_df = facts_df.filter(col("_known").isNull()).to(
            pending_df.schema.toNullable()
        )
        writes = [
            partial(self._customers.write, new_customers_df, batch_id),
            partial(
                self._waiting.write,
                unmatched_df,
                batch_id,
                replacing=new_customer_buckets,
            ),
        ]
        run_in_parallel(self.spark, writes)
        # Write the facts last, because this makes the batch visible to readers.
        self._facts.write(facts_df.filter("_known").drop("_known"), batch_id)

    def waiting(self) -> DataFrame:
        """Return the pending purchases whose customer record has not arrived yet."""
        return self._waiting.read(before=len(self._facts.batch_ids()))

    def read(self) -> DataFrame:
        batch_count = len(self._facts.batch_ids())
        empty_customers_df = self._customers.read(before=0)
        unmatched_df = build_fact_table(
            self._waiting.read(before=batch_count), empty_customers_df
        )
        return _union_by_name(self._facts.read(before=batch_count), unmatched_df)

    def _first_pass(self, batch_df: DataFrame) -> tuple[DataFrame, int, list[int]]:
        """Return the batch's customers, its purchase count, and its purchases' customer buckets.

        Spark does not push filters down into a micro-batch, so every use scans both inputs in full.
        The customers are therefore materialized, and purchase metrics are collected in the same pass.
        """
        is_purchase = col("purchase").isNotNull()
        observation = Observation()
        bucket = when(
            is_purchase, self._customers.bucket_for(col("purchase")[_JOIN_KEY])
        )
        observed_df = batch_df.observe(
            observation,
            count("purchase").alias("count"),
            collect_set(bucket).alias("buckets"),
        )
        new_customers_df = materialize(
            _extract_records(observed_df, "customer"), "newcomers"
        )
        return new_customers_df, observation.get["count"], observation.get["buckets"]


def _extract_records(batch_df: DataFrame, record_type: str) -> DataFrame:
    return batch_df.filter(col(record_type).isNotNull()).select(f"{record_type}.*")


def _union_by_name(left_df: DataFrame, right_df: DataFrame) -> DataFrame:
    return left_df.unionByName(right_df, allowMissingColumns=True)
