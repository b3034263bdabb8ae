"""Convert rows to and from JSON documents, and reconcile published documents with current rows."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, get, lit, struct, when
from pyspark.sql.types import StructType

from tillhouse.functions.json_text import (
    to_json_document,
    is_single_json_object,
    parse_document,
)
from tillhouse.functions.parsing import parse_date
from tillhouse.operators.columns import compute_once
from tillhouse.schemas import BIGINT, CUSTOMERS, DATE, STRING, table

_ATTRIBUTES = CUSTOMERS.attributes
_CUSTOMER_STRING_SCHEMA = table(id_client=BIGINT, **dict.fromkeys(_ATTRIBUTES, STRING))


def to_documents(df: DataFrame) -> DataFrame:
    """Serialize each row to a JSON string in ``doc_json``."""
    return df.select(to_json_document("*").alias("doc_json"))


def from_documents(documents: DataFrame, schema: StructType) -> DataFrame:
    """Parse each ``doc_json`` into a typed row, skipping any that is not a complete JSON object.

    A field that is missing or of the wrong type is null, and fields outside ``schema`` are dropped.
    """
    return with_document_fields(documents, schema).select(*schema.names)


def with_document_fields(documents: DataFrame, schema: StructType) -> DataFrame:
    """Like ``from_documents``, but also keep the columns of ``documents``."""
    date_fields = {field.name for field in schema if field.dataType == DATE}
    json_schema = table(
        **{f.name: STRING if f.name in date_fields else f.dataType for f in schema}
    )
    parsed = compute_once(
        documents, {"_doc": parse_document(col("doc_json"), json_schema)}
    )
    fields = get("_doc", 0)
    typed_columns = {
        name: parse_date(fields[name]) if name in date_fields else fields[name]
        for name in schema.names
    }
    is_complete_object = is_single_json_object(col("doc_json"), col("_doc"))
    return parsed.filter(is_complete_object).withColumns(typed_columns).drop("_doc")


def reconcile_customers(customers: DataFrame, documents: DataFrame) -> DataFrame:
    """For each customer key in either input, return the ``action`` needed to sync its document,
    if any, and the resulting ``doc_json``.

    The action is ``insert``, ``delete`` or ``replace``; duplicate documents are replaced even if
    they are all up to date. An unchanged document keeps its original JSON and its source ``file``.
    Documents without a key are ignored.
    """
    old_document = struct(struct(*_ATTRIBUTES).alias("attributes"), "doc_json", "file")
    published = (
        with_document_fields(documents, _CUSTOMER_STRING_SCHEMA)
        .filter(col("id_client").isNotNull())
        .groupBy("id_client")
        .agg(count("*").alias("nb_old_docs"), F.min(old_document).alias("old"))
    )
    current_attributes = struct(
        *(col(name).cast("string").alias(name) for name in _ATTRIBUTES)
    )
    doc_count = col("nb_old_docs")
    action = col("action")
    required_action = (
        when(doc_count == 0, "insert")
        .when(col("on_file").isNull(), "delete")
        .when(
            (doc_count > 1) | (col("old.attributes") != current_attributes), "replace"
        )
    )
    document = when(action.isNull(), col("old.doc_json")).when(
        action != "delete", to_json_document(*CUSTOMERS.fields)
    )
    return (
        customers.select(*CUSTOMERS.fields, lit(True).alias("on_file"))
        .join(published, "id_client", "full")
        .fillna({"nb_old_docs": 0})
        .withColumn("action", required_action)
        .withColumns(
            {"doc_json": document, "file": when(action.isNull(), col("old.file"))}
        )
        .select("id_client", action, doc_count, *_ATTRIBUTES, "doc_json", "file")
    )
