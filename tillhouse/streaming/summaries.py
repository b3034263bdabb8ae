"""Revenue aggregates and data freshness metrics, updated after every micro-batch."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count_if, current_timestamp, lit, when
from pyspark.sql.types import StructType

from tillhouse.functions.measures import (
    rollup_revenue_and_count,
    revenue_and_count,
    total,
)
from tillhouse.functions.periods import month_start
from tillhouse.operators.freshness import get_latest_exports
from tillhouse.operators.indicators import latest_growth, average_kpi_columns
from tillhouse.operators.joins import filter_by_keys
from tillhouse.operators.quantiles import OrderStatistics
from tillhouse.operators.rollups import get_customer_countries, rollup_measures
from tillhouse.runtime import materialize
from tillhouse.schemas import (
    BIGINT,
    DATE,
    DOUBLE,
    GOLD_SCHEMAS,
    STRING,
    TIMESTAMP,
    table,
)
from tillhouse.streaming.job import StreamingJob
from tillhouse.streaming.tables import BatchPartitionedTable, UpsertTable

_BATCH_ONLY_COLUMNS = ("montant_std", "montant_min", "montant_max")
STREAMING_KPI_SCHEMA = StructType(
    [field for field in GOLD_SCHEMAS["kpis"] if field.name not in _BATCH_ONLY_COLUMNS]
)


def _tallies(purchases: DataFrame, *grouping_sets: list[str]) -> DataFrame:
    """Compute running revenue and purchase counts by grouping set for groups a batch updates.

    Streaming does not support exact distinct counts, so callers group by the value instead.
    ``is_new`` flags a group in its first batch, the only one where its min and max batch
    timestamps are equal. Spark checkpoints the timestamp, so a retry produces the same flags.
    """
    group_cols = dict.fromkeys(
        name for grouping_set in grouping_sets for name in grouping_set
    )
    return (
        purchases.withColumn("batch_time", current_timestamp())
        .groupingSets(grouping_sets, *group_cols)
        .agg(
            *revenue_and_count(),
            (F.min("batch_time") == F.max("batch_time")).alias("is_new"),
        )
    )


def _aggregate_new_buyers(aggregates_df: DataFrame, *keys: str) -> DataFrame:
    """Group a ``_tallies`` batch by ``keys``, reducing per-buyer rows to a ``new_buyers`` count."""
    is_buyer = col("id_client").isNotNull()
    return aggregates_df.groupBy(*keys).agg(
        *(
            F.max(when(~is_buyer, col(name))).alias(name)
            for name in ("ca_total", "nb_achats")
        ),
        count_if(is_buyer & col("is_new")).alias("new_buyers"),
    )


def _increment_buyer_count(previous_count: Column) -> Column:
    return coalesce(previous_count, lit(0)) + col("new_buyers")


class DailyRollup(StreamingJob):
    """Maintains ``agg_jour``. Each batch upserts only the affected dates, regardless of age."""

    def __init__(self, spark: SparkSession, folder: str):
        super().__init__(spark, folder)
        self._days = UpsertTable(
            spark, f"{folder}/agg_jour", GOLD_SCHEMAS["agg_jour"], ["date"]
        )

    def changes(self, purchases: DataFrame) -> DataFrame:
        dated_purchases_df = purchases.withColumnRenamed("date_achat", "date")
        return _tallies(dated_purchases_df, ["date"], ["date", "id_client"])

    def store(self, batch_df: DataFrame, batch_id: int) -> None:
        previous_counts_df = self._days.read(before=batch_id).select(
            "date", "nb_clients"
        )
        daily_df = (
            _aggregate_new_buyers(batch_df, "date")
            .join(previous_counts_df, "date", "left")
            .withColumn("nb_clients", _increment_buyer_count(col("nb_clients")))
        )
        self._days.upsert(daily_df.select("date", *rollup_measures()), batch_id)

    def read(self) -> DataFrame:
        return self._days.read()


class CountryRevenue(StreamingJob):
    """Publishes ``ca_par_pays`` after each batch.

    Each batch is pre-aggregated to one row per buyer so that a hot key cannot skew the join, and
    the static ``customers`` table is filtered to those buyers. Their metrics are then added to
    the stored totals. Streaming state identifies first-time buyers.
    """

    def __init__(self, spark: SparkSession, folder: str, customers: DataFrame):
        super().__init__(spark, folder)
        self._customers = get_customer_countries(customers)
        self._countries = BatchPartitionedTable(
            spark, f"{folder}/ca_par_pays", GOLD_SCHEMAS["ca_par_pays"]
        )

    def changes(self, purchases: DataFrame) -> DataFrame:
        new_buyers_df = (
            _tallies(purchases, ["id_client"])
            .filter("is_new")
            .select("id_client", "is_new")
        )
        return purchases.select(
            "id_client", "montant", lit(False).alias("is_new")
        ).unionByName(new_buyers_df, allowMissingColumns=True)

    def store(self, batch_df: DataFrame, batch_id: int) -> None:
        buyers_df = batch_df.groupBy("id_client").agg(
            F.sum("montant").alias("ca_total"),
            count_if(~col("is_new")).alias("nb_achats"),
            count_if("is_new").alias("nb_clients"),
        )
        buyers_df = materialize(buyers_df, "buyers")
        increments_df = filter_by_keys(self._customers, buyers_df, "id_client").join(
            buyers_df, "id_client"
        )
        totals_df = (
            self._countries.read_latest(before=batch_id)
            .unionByName(increments_df, allowMissingColumns=True)
            .groupBy("pays")
            .agg(*rollup_revenue_and_count(), F.sum("nb_clients").alias("nb_clients"))
        )
        self._countries.write(totals_df.select("pays", *rollup_measures()), batch_id)

    def read(self) -> DataFrame:
        return self._countries.read_latest()


class HeadlineIndicators(StreamingJob):
    """Publishes the dashboard's seven headline KPIs, including an exact median, after each batch.

    The stored aggregates have one row per month, one per distinct amount, and one with both keys
    null that holds the buyer count. A new purchase rarely adds a row.
    """

    def __init__(self, spark: SparkSession, folder: str):
        super().__init__(spark, folder)
        aggregates_schema = table(
            month=DATE, amount=DOUBLE, ca_total=DOUBLE, nb_achats=BIGINT, buyers=BIGINT
        )
        self._tallies = UpsertTable(
            spark, f"{folder}/tallies", aggregates_schema, ["month", "amount"]
        )
        self._indicators = BatchPartitionedTable(
            spark, f"{folder}/kpis", STREAMING_KPI_SCHEMA
        )

    def changes(self, purchases: DataFrame) -> DataFrame:
        key_cols = {"month": month_start(col("date_achat")), "amount": col("montant")}
        return _tallies(
            purchases.withColumns(key_cols), ["month"], ["amount"], ["id_client"]
        )

    def store(self, batch_df: DataFrame, batch_id: int) -> None:
        previous_count_df = self._indicators.read_latest(before=batch_id).agg(
            F.max("nb_clients_uniques")
        )
        buyer_count = when(
            col("nb_achats").isNull(),
            _increment_buyer_count(previous_count_df.scalar()),
        )
        updates_df = _aggregate_new_buyers(batch_df, "month", "amount").withColumn(
            "buyers", buyer_count
        )
        self._tallies.upsert(updates_df, batch_id)
        self._indicators.write(self._current_indicators(), batch_id)

    def read(self) -> DataFrame:
        if not self._indicators.batch_ids():
            return self._current_indicators()
        return self._indicators.read_latest()

    def _current_indicators(self) -> DataFrame:
        aggregates_df = self._tallies.read()
        (median,) = OrderStatistics(
            aggregates_df, "amount", weight="nb_achats"
        ).quantiles([0.5])
        return (
            aggregates_df.filter(col("amount").isNull())
            .agg(
                total("ca_total").alias("ca_total"),
                coalesce(F.sum("nb_achats"), lit(0)).alias("nb_achats_total"),
                coalesce(F.max("buyers"), lit(0)).alias("nb_clients_uniques"),
                latest_growth(col("month"), col("ca_total")).alias(
                    "taux_croissance_mensuel"
                ),
            )
            .withColumns(
                average_kpi_columns() | {"montant_median": lit(median).cast("double")}
            )
            .select(*self._indicators.schema.names)
        )


class LatestExports(StreamingJob):
    """Tracks the latest export per collection from the refresh log.

    A late-arriving older entry never overwrites a newer one.
    """

    def __init__(self, spark: SparkSession, folder: str):
        super().__init__(spark, folder)
        schema = table(
            collection=STRING,
            log_id=BIGINT,
            write_end=TIMESTAMP,
            duration_seconds=DOUBLE,
            record_count=BIGINT,
            nb_entries=BIGINT,
        )
        self._latest = UpsertTable(
            spark, f"{folder}/latest_refresh", schema, ["collection"]
        )

    def changes(self, refresh_log_df: DataFrame) -> DataFrame:
        return get_latest_exports(refresh_log_df)

    def store(self, batch_df: DataFrame, batch_id: int) -> None:
        self._latest.upsert(batch_df, batch_id)

    def read(self) -> DataFrame:
        return self._latest.read()
