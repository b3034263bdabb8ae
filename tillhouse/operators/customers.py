"""Customer analytics: revenue, RFM scores, cohorts, retention and identity resolution."""

from datetime import date
from string import ascii_lowercase, ascii_uppercase

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    count_distinct,
    count_if,
    datediff,
    lag,
    lit,
    translate,
    trim,
    when,
)

from tillhouse.functions.measures import (
    average_order_value,
    percent,
    revenue_and_count,
    to_cents,
    total,
)
from tillhouse.functions.parsing import parse_key
from tillhouse.functions.periods import month_label, month_number, month_start
from tillhouse.functions.rules import is_email
from tillhouse.operators.components import connected_components
from tillhouse.operators.joins import lookup
from tillhouse.operators.quantiles import OrderStatistics
from tillhouse.runtime import run_parallel_by_name, materialize

SCORE_LEVELS = 5


def compute_customer_revenue(purchases: DataFrame, customers: DataFrame) -> DataFrame:
    """Compute revenue and activity for every customer in ``customers``, ``purchases`` or both."""
    activity = purchases.groupBy("id_client").agg(
        *revenue_and_count(),
        count_distinct("produit").alias("nb_produits"),
        F.min("date_achat").alias("premier_achat"),
        F.max("date_achat").alias("dernier_achat"),
    )
    known_customers = customers.select(
        "id_client", lit(True).alias("client_connu"), "pays"
    )
    return (
        known_customers.join(activity, "id_client", "full")
        .fillna(
            {"client_connu": False, "ca_total": 0.0, "nb_achats": 0, "nb_produits": 0}
        )
        .select(
            *known_customers.columns,
            "ca_total",
            "nb_achats",
            average_order_value(),
            "nb_produits",
            "premier_achat",
            "dernier_achat",
        )
    )


def build_buyer_profiles(purchases: DataFrame, as_of: date) -> DataFrame:
    """Compute recency in days, purchase count and revenue for each buyer."""
    recency = datediff(lit(as_of), F.max("date_achat")).alias("recence_jours")
    return (
        purchases.groupBy("id_client")
        .agg(recency, *revenue_and_count())
        .select("id_client", "recence_jours", "nb_achats", "ca_total")
    )


def rfm_scores(purchases: DataFrame, as_of: date) -> DataFrame:
    """Return each buyer's profile with recency, frequency and monetary scores from 1 to 5.

    A score is 1 plus the number of full quintiles of buyers who rank strictly lower, so ties
    get the same score. Monetary value is compared in cents.
    """
    profiles = materialize(build_buyer_profiles(purchases, as_of), "profiles")
    metrics = {
        "score_r": -col("recence_jours"),
        "score_f": col("nb_achats"),
        "score_m": to_cents("ca_total"),
    }
    scores = run_parallel_by_name(
        profiles.sparkSession,
        metrics,
        lambda name: _quintile_score(profiles, metrics[name]),
    )
    return profiles.withColumns(scores)


def _quintile_score(profiles: DataFrame, metric: Column) -> Column:
    """Score ``metric`` from 1 to 5 using four order statistics instead of a global ranking.
    At least k buyers rank strictly lower if and only if the k-th lowest does."""
    stats = OrderStatistics(profiles.select(metric.alias("merit")), "merit")
    levels = range(1, SCORE_LEVELS) if stats.count else ()
    ranks = [(level * stats.count - 1) // SCORE_LEVELS for level in levels]
    thresholds = stats.at_ranks(ranks)
    return sum(((metric > thresholds[rank]).cast("int") for rank in ranks), lit(1))


def _monthly_revenue_by_buyer(purchases: DataFrame) -> DataFrame:
    """Sum ``revenue`` per buyer and ``month``, which limits even hot keys to one row per month."""
    month = month_start(col("date_achat")).alias("month")
    return purchases.groupBy("id_client", month).agg(F.sum("montant").alias("revenue"))


def build_signup_cohorts(purchases: DataFrame, customers: DataFrame) -> DataFrame:
    """Compute buyers, revenue and retention per monthly sign-up cohort, by months since sign-up.

    Excludes purchases by unknown customers and purchases from before the sign-up month.
    """
    members = customers.select(
        "id_client", month_start(col("date_inscription")).alias("cohort")
    )
    cohort_sizes = members.groupBy("cohort").agg(count("*").alias("nb_inscrits"))
    months_since_signup = month_number(col("month")) - month_number(col("cohort"))
    return (
        _monthly_revenue_by_buyer(purchases)
        .join(members, "id_client")
        .filter(col("month") >= col("cohort"))
        .groupBy("cohort", "month")
        .agg(count("*").alias("nb_clients"), F.sum("revenue").alias("ca_total"))
        .join(cohort_sizes, "cohort")
        .select(
            month_label(col("cohort")).alias("cohorte"),
            months_since_signup.alias("mois_ecoules"),
            "nb_inscrits",
            "nb_clients",
            "ca_total",
            percent(col("nb_clients"), col("nb_inscrits")).alias("retention_pct"),
        )
    )


def new_and_returning_buyers(purchases: DataFrame) -> DataFrame:
    """Segment each month's buyers and revenue into new (``nouveaux``), retained from the
    previous month (``fideles``) and reactivated after a gap (``reactives``)."""
    month = month_number(col("month"))
    gap = col("gap")
    segments = {"nouveaux": gap.isNull(), "fideles": gap == 1, "reactives": gap > 1}
    return (
        _monthly_revenue_by_buyer(purchases)
        .withColumn(
            "gap",
            month - lag(month).over(Window.partitionBy("id_client").orderBy("month")),
        )
        .groupBy(col("month").alias("mois"))
        .agg(
            *(
                count_if(in_segment).alias(f"nb_{name}")
                for name, in_segment in segments.items()
            ),
            *(
                total(when(in_segment, col("revenue"))).alias(f"ca_{name}")
                for name, in_segment in segments.items()
            ),
        )
        .withColumn("mois", month_label(col("mois")))
    )


def resolve_identities(raw_customers: DataFrame) -> DataFrame:
    """Group customer keys that are linked by shared e-mail addresses, directly or transitively.

    Every parseable key gets its group's smallest key as ``id_groupe`` and the group size as
    ``nb_comptes``. Addresses are trimmed and compared ignoring ASCII case. Each key is linked only
    to the smallest key with the same address, so a placeholder on a million accounts produces a
    million edges rather than a million squared.
    """
    email = col("email")
    normalized_email = when(
        is_email(email), translate(trim(email), ascii_uppercase, ascii_lowercase)
    )
    accounts = raw_customers.select(
        parse_key(col("id_client")).alias("id_client"),
        normalized_email.alias("address"),
    )
    accounts = materialize(
        accounts.filter(col("id_client").isNotNull()).distinct(), "accounts"
    )

    with_email = accounts.filter(col("address").isNotNull())
    shared_emails = (
        with_email.groupBy("address")
        .agg(F.min("id_client").alias("least"), F.max("id_client").alias("greatest"))
        .filter(col("least") < col("greatest"))
        .drop("greatest")
    )
    edges = lookup(
        with_email,
        materialize(shared_emails, "addresses"),
        "address",
        spread_by="id_client",
        how="inner",
    )
    non_root_nodes = connected_components(edges.distinct(), "id_client", "least")

    group_sizes = non_root_nodes.groupBy("root").agg((count("*") + 1).alias("size"))
    members = lookup(non_root_nodes, group_sizes, "root", spread_by="node").unionByName(
        group_sizes.withColumn("node", col("root"))
    )
    return (
        accounts.select("id_client")
        .distinct()
        .join(members.withColumnRenamed("node", "id_client"), "id_client", "left")
        .select(
            "id_client",
            coalesce("root", "id_client").alias("id_groupe"),
            coalesce("size", lit(1)).alias("nb_comptes"),
        )
    )
