"""Gold stage: build the star schema and revenue summaries from the silver tables."""

from collections.abc import Callable, Container, Iterable, Mapping
from functools import partial, reduce

from pyspark.sql import DataFrame
from pyspark.sql.functions import count, lit

from tillhouse.functions.measures import revenue_desc_order, total
from tillhouse.functions.periods import DAY, MONTH, WEEK
from tillhouse.operators import rollups, star
from tillhouse.operators.indicators import compute_kpis_from_subtotals
from tillhouse.operators.rollups import Subtotals
from tillhouse.plans.silver import read_silver
from tillhouse.runtime import run_parallel_by_name, once, scratch_scope
from tillhouse.schemas import (
    CUSTOMERS,
    GOLD_SCHEMAS,
    PURCHASES,
    REVENUE_COLUMN_BY_TABLE,
)
from tillhouse.sources.layer import Layer, MissingTableError

ROLLUPS = {"agg_jour": DAY, "agg_semaine": WEEK, "agg_mois": MONTH}


@scratch_scope()
def run_gold(
    silver: Layer, gold: Layer, tables: Iterable[str] = GOLD_SCHEMAS
) -> dict[str, DataFrame]:
    """Overwrite the given gold tables (all nine by default) and return them by name.

    The summaries read the narrow silver purchases rather than the wide fact table, so all tables
    can be built in parallel. Only the fact table and ``dim_clients`` keep silver's extra columns.
    """
    tables = list(tables)
    purchases = silver.read_columns(PURCHASES.silver_table, PURCHASES.silver_schema)
    customers = silver.read_columns(CUSTOMERS.silver_table, GOLD_SCHEMAS["dim_clients"])
    read_full = partial(read_silver, silver)
    builders = make_summary_builders(
        make_subtotals_provider(purchases, tables), customers
    ) | {
        "fact_achats": lambda: star.build_fact_table(
            read_full(PURCHASES), read_full(CUSTOMERS)
        ),
        "dim_clients": lambda: star.customer_dimension(read_full(CUSTOMERS)),
        "dim_produits": lambda: star.build_product_dimension(purchases),
        **{
            name: partial(rollups.period_rollup, purchases, ROLLUPS[name])
            for name in ROLLUPS
        },
    }
    return run_parallel_by_name(
        gold.spark, tables, lambda name: gold.write(name, builders[name]())
    )


def make_subtotals_provider(
    purchases: DataFrame, tables: Container[str]
) -> Callable[[], Subtotals]:
    """Return a memoized subtotals provider that uses one scan if ``tables`` includes ``kpis``."""
    compute = Subtotals.in_one_scan if "kpis" in tables else Subtotals.on_demand
    return once(partial(compute, purchases))


def make_summary_builders(
    get_subtotals: Callable[[], Subtotals], customers: DataFrame
) -> dict[str, Callable[[], DataFrame]]:
    """Return a builder for each of the three tables derived from the shared subtotals."""

    def build_country_rollup() -> DataFrame:
        rollup = rollups.country_rollup(get_subtotals().buyers, customers)
        return rollup.orderBy(*revenue_desc_order("pays"))

    return {
        "kpis": lambda: compute_kpis_from_subtotals(get_subtotals()),
        "dim_dates": lambda: star.build_date_dimension(get_subtotals().days),
        "ca_par_pays": build_country_rollup,
    }


def read_gold(gold: Layer, name: str) -> DataFrame:
    """Read a gold table, treating a partial write from an interrupted run as a missing table."""
    if not gold.has(name):
        raise MissingTableError(f"There is no complete table {name} in {gold.root}")
    return gold.read(name, GOLD_SCHEMAS[name])


def compute_control_totals(tables: Mapping[str, DataFrame]) -> DataFrame:
    """Return the row count and total revenue of each gold table. Revenue is null for dimensions.

    Revenue must reconcile across the fact table, the KPIs and the three time rollups.
    """

    def summarize_table(name: str, df: DataFrame) -> DataFrame:
        revenue = (
            total(REVENUE_COLUMN_BY_TABLE[name])
            if name in REVENUE_COLUMN_BY_TABLE
            else lit(None).cast("double")
        )
        return df.agg(
            lit(name).alias("table_name"),
            count("*").alias("nb_rows"),
            revenue.alias("ca_total"),
        )

    return reduce(
        DataFrame.unionByName, (summarize_table(*item) for item in tables.items())
    )


def query_gold(gold: Layer, sql_query: str, **parameters: object) -> DataFrame:
    """Register the nine gold tables as temporary views and run a Spark SQL query against them.

    ``parameters`` are bound to the query's ``:name`` markers. The views are named after their
    tables and remain registered for the rest of the session.
    """
    for name, df in run_parallel_by_name(
        gold.spark, GOLD_SCHEMAS, partial(read_gold, gold)
    ).items():
        df.createOrReplaceTempView(name)
    return gold.spark.sql(sql_query, args=parameters)
