"""Names and types of every table, from the source files to the serving store.

Column names are French because dashboards and BI tools depend on them: *achat* purchase,
*montant* amount, *ca* revenue, *panier moyen* mean basket, *nb* count, *pays* country,
*nom* name, *inscription* sign-up.
"""

from collections.abc import Mapping
from dataclasses import dataclass
from enum import Enum

from pyspark.sql.types import (
    BooleanType,
    DataType,
    DateType,
    DoubleType,
    IntegerType,
    LongType,
    MapType,
    StringType,
    StructField,
    StructType,
    TimestampNTZType,
)

BIGINT = LongType()
BOOLEAN = BooleanType()
DATE = DateType()
DOUBLE = DoubleType()
INT = IntegerType()
STRING = StringType()
TIMESTAMP = TimestampNTZType()


def table(**columns: DataType) -> StructType:
    """A flat schema with the given nullable columns, in order."""
    return StructType([StructField(name, kind) for name, kind in columns.items()])


SOURCE_ORDER = "src_ord"
EXTRA_FIELDS = "extra_fields"
BATCH_ID = "batch_id"
# Columns that say where a row came from. Bronze and silver carry them; gold does not.
LINEAGE_COLUMNS = (SOURCE_ORDER, "file_name", "received_on", BATCH_ID)


class FieldKind(Enum):
    """What a delivered text field stands for. The value is its type in silver."""

    KEY = BIGINT
    AMOUNT = DOUBLE
    DAY = DATE
    TEXT = STRING


@dataclass(frozen=True)
class Dataset:
    """One of the two things that shops deliver: customers or purchases."""

    name: str
    key: str
    day: str
    fields: Mapping[str, FieldKind]
    optional: tuple[str, ...]
    bronze_table: str
    silver_table: str

    @property
    def file_suffix(self) -> str:
        return f"{self.name}.csv"

    @property
    def required(self) -> list[str]:
        return [name for name in self.fields if name not in self.optional]

    @property
    def attributes(self) -> list[str]:
        return [name for name in self.fields if name != self.key]

    @property
    def types(self) -> dict[str, DataType]:
        return {name: kind.value for name, kind in self.fields.items()}

    @property
    def raw_schema(self) -> StructType:
        """The columns that every bronze table of this dataset has."""
        return table(src_ord=BIGINT, **dict.fromkeys(self.fields, STRING))

    @property
    def landed_schema(self) -> StructType:
        """A bronze table that was landed from CSV files."""
        return self.raw_schema.add("file_name", STRING).add(
            EXTRA_FIELDS, MapType(STRING, STRING)
        )

    @property
    def silver_schema(self) -> StructType:
        return table(**self.types, src_ord=BIGINT)

    @property
    def quarantine_table(self) -> str:
        return f"{self.name}_quarantine"

    @property
    def quarantine_schema(self) -> StructType:
        return self.raw_schema.add("reason", STRING).add("kept_ord", BIGINT)


CUSTOMERS = Dataset(
    name="clients",
    key="id_client",
    day="date_inscription",
    fields={
        "id_client": FieldKind.KEY,
        "nom": FieldKind.TEXT,
        "email": FieldKind.TEXT,
        "date_inscription": FieldKind.DAY,
        "pays": FieldKind.TEXT,
    },
    optional=("pays",),
    bronze_table="clients_raw",
    silver_table="clientele",
)
PURCHASES = Dataset(
    name="achats",
    key="id_achat",
    day="date_achat",
    fields={
        "id_achat": FieldKind.KEY,
        "id_client": FieldKind.KEY,
        "date_achat": FieldKind.DAY,
        "montant": FieldKind.AMOUNT,
        "produit": FieldKind.TEXT,
    },
    optional=("produit",),
    bronze_table="achats_raw",
    silver_table="achats",
)
DATASETS = {dataset.name: dataset for dataset in (CUSTOMERS, PURCHASES)}
# The tables whose files are sorted, so that a filter on the column skips nearly all of each file.
SORT_COLUMN_BY_TABLE = {PURCHASES.silver_table: PURCHASES.day}

SOURCE_LINES_SCHEMA = table(line_id=BIGINT, file_name=STRING, line_text=STRING)
MALFORMED_TABLE = "malformed_records"
BRONZE_SCHEMAS = {
    dataset.bronze_table: dataset.landed_schema for dataset in DATASETS.values()
} | {
    MALFORMED_TABLE: table(
        src_ord=BIGINT, file_name=STRING, dataset=STRING, line_text=STRING
    )
}

_MEASURES = {
    "ca_total": DOUBLE,
    "panier_moyen": DOUBLE,
    "nb_achats": BIGINT,
    "nb_clients": BIGINT,
}

GOLD_SCHEMAS = {
    "fact_achats": table(
        **(PURCHASES.types | CUSTOMERS.types), annee_mois=STRING, annee_semaine=STRING
    ),
    "kpis": table(
        ca_total=DOUBLE,
        nb_achats_total=BIGINT,
        panier_moyen=DOUBLE,
        nb_clients_uniques=BIGINT,
        montant_moyen_par_client=DOUBLE,
        taux_croissance_mensuel=DOUBLE,
        montant_median=DOUBLE,
        montant_std=DOUBLE,
        montant_min=DOUBLE,
        montant_max=DOUBLE,
    ),
    "dim_clients": table(**CUSTOMERS.types),
    "dim_produits": table(id_produit=BIGINT, produit=STRING),
    "dim_dates": table(
        date=DATE,
        jour=INT,
        mois=INT,
        annee=INT,
        jour_semaine=STRING,
        semaine=INT,
        trimestre=INT,
        id_date=BIGINT,
    ),
    "agg_jour": table(date=DATE, **_MEASURES),
    "agg_semaine": table(semaine=STRING, **_MEASURES),
    "agg_mois": table(mois=STRING, **_MEASURES),
    "ca_par_pays": table(pays=STRING, **_MEASURES),
}
# The column that holds the revenue, in every gold table but the dimensions.
REVENUE_COLUMN_BY_TABLE = {"fact_achats": "montant"} | {
    name: "ca_total"
    for name, schema in GOLD_SCHEMAS.items()
    if "ca_total" in schema.names
}

DEFAULT_PREFIX = "gold_"
DOCUMENTS_SCHEMA = table(collection=STRING, doc_json=STRING)
STORE_DUMP_SCHEMA = table(storage_id=BIGINT, collection=STRING, doc_json=STRING)
DOCUMENTS_WITH_FILE_SCHEMA = table(doc_json=STRING, file=STRING)
REFRESH_LOG_SCHEMA = table(
    log_id=BIGINT,
    collection=STRING,
    write_start=STRING,
    write_end=STRING,
    duration_seconds=DOUBLE,
    record_count=BIGINT,
    logged_at=STRING,
)
REFRESH_READS_SCHEMA = table(
    read_id=BIGINT,
    collection=STRING,
    read_timestamp=TIMESTAMP,
    read_duration_seconds=DOUBLE,
)
