"""The serving store: collections of JSON documents, and a log of when each was refreshed."""

import re
import time
from abc import ABC, abstractmethod
from collections.abc import Callable, Iterable, Sequence
from dataclasses import dataclass
from functools import partial

from pyspark.sql import DataFrame, DataFrameWriter, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit

from tillhouse.filesystem import Location
from tillhouse.functions.json_text import replace_line_breaks
from tillhouse.operators.documents import from_documents, to_documents
from tillhouse.runtime import utc_now, create_small_df
from tillhouse.schemas import (
    DEFAULT_PREFIX,
    DOCUMENTS_SCHEMA,
    DOCUMENTS_WITH_FILE_SCHEMA,
    GOLD_SCHEMAS,
)
from tillhouse.sources.connector import Connector
from tillhouse.sources.refresh_log import (
    LOG_COLLECTION,
    ConnectorLog,
    ExportRecord,
    FolderLog,
    RefreshLog,
)
from tillhouse.sources.swap import VersionedFolder

# About 75 MB of fact documents, uncompressed. Updating one document rewrites its entire file,
# and each compressed file is read by a single task.
DOCUMENTS_PER_FILE = 250_000

_COLLECTION_NAME_PATTERN = re.compile(r"[\w.-]+")


class ServingStore(ABC):
    """A store of collections addressed by gold table name and namespaced by tenant ``prefix``."""

    spark: SparkSession
    prefix: str

    @property
    @abstractmethod
    def log(self) -> RefreshLog:
        """The refresh log shared by all tenants."""

    def collection(self, table: str) -> str:
        """Return the full collection name for a table."""
        name = self.prefix + table
        if not _COLLECTION_NAME_PATTERN.fullmatch(name) or name == LOG_COLLECTION:
            raise ValueError(f"{name!r} cannot name a collection")
        return name

    def publish(self, table: str, df: DataFrame) -> ExportRecord:
        """Overwrite a collection with one flat document per row, and log the export."""

        def overwrite_collection() -> int:
            observation = Observation()
            self._replace(table, df.observe(observation, F.count("*").alias("count")))
            return observation.get["count"]

        return self._logged(table, overwrite_collection)

    def documents(self, *tables: str) -> DataFrame:
        """Return ``collection`` and ``doc_json`` for any documents stored for these tables."""
        documents_df = create_small_df(self.spark, [], DOCUMENTS_SCHEMA).limit(0)
        for table in tables:
            collection = lit(self.collection(table))
            documents_df = documents_df.union(
                self._stored(table).select(collection, "doc_json")
            )
        return documents_df

    def read(self, table: str) -> DataFrame:
        """Read one of the nine published tables using its gold schema."""
        return parse_published_table(self.documents(table), table, self.prefix)

    @abstractmethod
    def _replace(self, table: str, df: DataFrame) -> None: ...

    @abstractmethod
    def _stored(self, table: str) -> DataFrame: ...

    def _logged(self, table: str, export: Callable[[], int]) -> ExportRecord:
        """Run, time and log ``export``, which returns the collection's resulting document count."""
        started_at = utc_now()
        timer_start = time.perf_counter()
        count = export()
        elapsed = time.perf_counter() - timer_start
        record = ExportRecord(
            time.time_ns(),
            self.collection(table),
            started_at,
            utc_now(),
            elapsed,
            count,
        )
        self.log.record(record)
        return record


@dataclass(frozen=True)
class FolderStore(ServingStore):
    """A store that writes each collection as a folder of JSON Lines files, ready for bulk loading.

    Documents repeat every field name and are much larger than the source table, so files are
    compressed unless ``compression`` is ``none``. Reads infer the codec from the file extension.

    Old documents are kept until all new ones are written, so a failed export changes nothing.
    """

    spark: SparkSession
    root: str
    prefix: str = DEFAULT_PREFIX
    documents_per_file: int = DOCUMENTS_PER_FILE
    compression: str = "gzip"

    @property
    def log(self) -> FolderLog:
        return FolderLog(self.spark, self._folder(LOG_COLLECTION))

    def restore(self, dump_df: DataFrame) -> None:
        """Load a ``collection``/``doc_json`` dump into a new store, including malformed documents.

        Rebalancing gives each small collection one file and still splits the large ones.
        """
        lines_df = dump_df.select(
            "collection", replace_line_breaks(col("doc_json")).alias("doc_json")
        )
        writer = self._writer(lines_df.hint("rebalance", "collection"))
        writer.partitionBy("collection").text(self._collections.uri)

    def read_for_change(self, table: str) -> DataFrame:
        """Complete any interrupted commit, then read each ``doc_json`` with its ``file``.

        Only for the collection's single writer.
        """
        self._folder(self.collection(table)).finish()
        return self._stored(table)

    def patch(
        self,
        table: str,
        outdated: Sequence[str],
        documents_df: DataFrame,
        total_count: int,
    ) -> ExportRecord:
        """Replace ``outdated`` files with ``documents_df`` and log the resulting ``total_count``."""

        def replace_files() -> int:
            if outdated or not documents_df.isEmpty():
                folder = self._folder(self.collection(table))
                folder.patch(partial(self._write, documents_df), outdated)
            return total_count

        return self._logged(table, replace_files)

    @property
    def _collections(self) -> Location:
        return Location(self.spark, f"{self.root}/collections")

    def _folder(self, collection: str) -> VersionedFolder:
        return VersionedFolder(
            self._collections, f"collection={collection}", f"of-{collection}"
        )

    def _replace(self, table: str, df: DataFrame) -> None:
        self._folder(self.collection(table)).replace(
            partial(self._write, to_documents(df))
        )

    def _write(self, documents_df: DataFrame, path: str) -> None:
        self._writer(documents_df.select("doc_json")).text(path)

    def _writer(self, lines_df: DataFrame) -> DataFrameWriter:
        return lines_df.write.options(
            maxRecordsPerFile=self.documents_per_file, compression=self.compression
        )

    def _stored(self, table: str) -> DataFrame:
        folder = self._folder(self.collection(table)).find()
        if folder is None:
            return create_small_df(self.spark, [], DOCUMENTS_WITH_FILE_SCHEMA)
        lines_df = self.spark.read.text(folder.uri)
        return lines_df.select("value", "_metadata.file_name").toDF(
            *DOCUMENTS_WITH_FILE_SCHEMA.names
        )


@dataclass(frozen=True)
class ConnectorStore(ServingStore):
    """A connector-backed store. Read isolation during an overwrite depends on the data source."""

    connector: Connector
    prefix: str = DEFAULT_PREFIX

    @property
    def spark(self) -> SparkSession:
        return self.connector.spark

    @property
    def log(self) -> ConnectorLog:
        return ConnectorLog(self.connector)

    def _replace(self, table: str, df: DataFrame) -> None:
        self.connector.write(self.collection(table), df, "overwrite")

    def _stored(self, table: str) -> DataFrame:
        return to_documents(
            self.connector.read(self.collection(table), GOLD_SCHEMAS.get(table))
        )


def filter_table_documents(
    dump_df: DataFrame, tables: Iterable[str], prefix: str = DEFAULT_PREFIX
) -> DataFrame:
    """Filter a store's ``collection``/``doc_json`` rows to the documents of the given tables."""
    return dump_df.filter(col("collection").isin([prefix + table for table in tables]))


def parse_published_table(
    dump_df: DataFrame, table: str, prefix: str = DEFAULT_PREFIX
) -> DataFrame:
    """Parse one of the nine published tables from a store's documents using its gold schema."""
    if table not in GOLD_SCHEMAS:
        raise ValueError(
            f"The table must be one of {', '.join(GOLD_SCHEMAS)}, not {table!r}"
        )
    return from_documents(
        filter_table_documents(dump_df, [table], prefix), GOLD_SCHEMAS[table]
    )
