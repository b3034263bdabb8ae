"""Pagination for the fact table and its published documents."""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    asc_nulls_last,
    broadcast,
    col,
    count,
    floor,
    least,
    lit,
)

from tillhouse.operators.documents import from_documents, with_document_fields
from tillhouse.operators.joins import MAX_BROADCAST_KEYS
from tillhouse.operators.ordering import with_row_number
from tillhouse.operators.quantiles import OrderStatistics
from tillhouse.operators.star import build_fact_table
from tillhouse.runtime import materialize
from tillhouse.schemas import BIGINT, GOLD_SCHEMAS, table

PAGE_SIZE = 1000
PREVIEW_SIZE = 100
# Stop narrowing the key range once it has at most this many extra rows on each side of the page.
SPARE_ROWS = 20_000
# Maximum number of rows to sort in a single task.
MAX_SORTED_ROWS = 100_000


@dataclass(frozen=True)
class Page:
    """A page of consecutive ``rows``, with its row count (``size``) and the table's (``total``)."""

    rows: DataFrame
    size: int
    total: int


def get_page(
    rows: DataFrame,
    key: str,
    skip: int = 0,
    limit: int = PAGE_SIZE,
    tie_break: Sequence[str] = (),
) -> Page:
    """Return up to ``limit`` rows from offset ``skip``, ordered by a numeric key with nulls last.

    ``tie_break`` must order distinct rows that share a key. A limit of 0 means no limit.
    Using ``offset`` alone would send all skipped rows through one task. Instead, rows are filtered
    to a narrow key range located by rank, so the last page is as cheap as the first.
    """
    if skip < 0 or limit < 0:
        raise ValueError(
            f"skip and limit must not be negative, but are {skip} and {limit}"
        )
    key_stats = OrderStatistics(rows, key)
    total = key_stats.count + key_stats.missing
    end = min(skip + limit, total) if limit else total
    if end <= skip:
        return Page(rows.limit(0), 0, total)

    key_filter = lit(False)
    range_offset = key_stats.count
    if skip < key_stats.count:
        low, high, range_offset = key_stats.around(
            skip, min(end, key_stats.count) - 1, SPARE_ROWS
        )
        key_filter = col(key).between(low, high)
    if end > key_stats.count:
        key_filter |= col(key).isNull()
    sort_cols = _sort_order(key, tie_break)
    local_start = skip - range_offset
    local_end = end - range_offset
    if local_end <= MAX_SORTED_ROWS:
        return Page(
            rows.filter(key_filter)
            .orderBy(*sort_cols)
            .limit(local_end)
            .offset(local_start),
            end - skip,
            total,
        )
    numbered = with_row_number(rows.filter(key_filter), sort_cols, "_place")
    page_rows = numbered.filter(col("_place").between(local_start + 1, local_end))
    return Page(page_rows.orderBy("_place").drop("_place"), end - skip, total)


def fact_page(
    purchases: DataFrame, customers: DataFrame, skip: int = 0, limit: int = PAGE_SIZE
) -> DataFrame:
    """Return a page of the fact table ordered by ``id_achat``, with its row count in ``nb_rows``."""
    page = get_page(purchases, "id_achat", skip, limit)
    return _build_page_facts(page, customers).withColumn(
        "nb_rows", lit(page.size).cast("bigint")
    )


def fact_preview(
    purchases: DataFrame, customers: DataFrame, size: int = PREVIEW_SIZE
) -> DataFrame:
    """Return the first fact rows by ``id_achat``, with the total row count in ``nb_total``."""
    page = Page(purchases.orderBy("id_achat").limit(size), size, purchases.count())
    return _build_page_facts(page, customers).withColumn(
        "nb_total", lit(page.total).cast("bigint")
    )


def preview(facts: DataFrame, size: int = PREVIEW_SIZE) -> DataFrame:
    """Like ``fact_preview``, but for a prebuilt fact table that may have duplicate or null keys."""
    first_rows = facts.orderBy(asc_nulls_last("id_achat")).limit(size)
    return first_rows.withColumn("nb_total", facts.agg(count("*")).scalar())


def get_published_page(
    documents: DataFrame, skip: int = 0, limit: int = PAGE_SIZE
) -> DataFrame:
    """Return a page of the fact ``documents`` as typed rows. Keys may be duplicated or missing.

    Ties are broken by ``storage_id`` if the store provides it, otherwise by the JSON text.
    For documents outside the page, only the key is parsed.
    """
    keyed_documents = with_document_fields(documents, table(id_achat=BIGINT))
    page = get_page(
        keyed_documents, "id_achat", skip, limit, _tie_break_columns(documents)
    )
    return from_documents(page.rows, GOLD_SCHEMAS["fact_achats"])


def paginate_published_facts(documents: DataFrame, size: int = PAGE_SIZE) -> DataFrame:
    """Return all pages of ``get_published_page`` at once. Each row gets a 1-based ``page`` number
    and ``position`` within the page, plus the page's row count in ``nb_rows``."""
    columns = GOLD_SCHEMAS["fact_achats"].names
    tie_break = _tie_break_columns(documents)
    facts = with_document_fields(documents, GOLD_SCHEMAS["fact_achats"]).select(
        *columns, *tie_break
    )
    numbered = with_row_number(facts, _sort_order("id_achat", tie_break), "place")
    row_index = col("place") - 1
    page_start = row_index - row_index % size
    return numbered.select(
        (floor(row_index / size) + 1).alias("page"),
        (row_index % size + 1).cast("int").alias("position"),
        *columns,
        least(lit(size), numbered.count() - page_start).alias("nb_rows"),
    )


def _sort_order(key: str, tie_break: Sequence[str]) -> list[Column | str]:
    return [asc_nulls_last(key), *tie_break]


def _tie_break_columns(documents: DataFrame) -> list[str]:
    return ["storage_id" if "storage_id" in documents.columns else "doc_json"]


def _build_page_facts(page: Page, customers: DataFrame) -> DataFrame:
    """Build fact rows for only the purchases in ``page``, ordered by key."""
    purchases = materialize(page.rows, "page")
    if page.size <= MAX_BROADCAST_KEYS:
        customer_ids = broadcast(purchases.select("id_client"))
        customers = customers.join(customer_ids, "id_client", "left_semi")
    return build_fact_table(purchases, customers).orderBy("id_achat")
