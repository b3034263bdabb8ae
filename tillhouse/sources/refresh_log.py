"""The export log, stored as a collection in the serving store that it tracks."""

import json
import logging
import threading
import uuid
from abc import ABC, abstractmethod
from collections.abc import Mapping
from dataclasses import dataclass
from datetime import datetime

from pyspark.sql import DataFrame, SparkSession

from tillhouse.runtime import utc_now, create_small_df
from tillhouse.schemas import REFRESH_LOG_SCHEMA, table
from tillhouse.sources.connector import Connector
from tillhouse.sources.swap import VersionedFolder

logger = logging.getLogger(__name__)

# The log is shared by all tenants of a store, so its name has no tenant prefix.
LOG_COLLECTION = "_refresh_metadata"
# Compact small files once the log folder has this many below the size threshold.
MAX_SMALL_FILES = 64
SMALL_FILE_BYTES = 8 << 20

_DOCUMENT_FIELD_NAMES = {"log_id": "_id", "logged_at": "timestamp"}
_DOCUMENT_SCHEMA = table(
    **{
        _DOCUMENT_FIELD_NAMES.get(f.name, f.name): f.dataType
        for f in REFRESH_LOG_SCHEMA
    }
)

_write_lock = threading.Lock()


@dataclass(frozen=True)
class ExportRecord:
    """A completed export, with the collection's resulting document count."""

    log_id: int
    collection: str
    write_start: datetime
    write_end: datetime
    duration_seconds: float
    record_count: int


class RefreshLog(ABC):
    """An append-only log with one flat document per export."""

    def read(self) -> DataFrame:
        return self._documents().toDF(*REFRESH_LOG_SCHEMA.names)

    def append(self, entries_df: DataFrame) -> None:
        """Append entries from another log without modifying them."""
        with _write_lock:
            self._add_all(
                entries_df.select(*REFRESH_LOG_SCHEMA.names).toDF(
                    *_DOCUMENT_SCHEMA.names
                )
            )

    def record(self, export: ExportRecord) -> None:
        """Log an export. Its documents are already published, so a failure only logs a warning."""
        entry = vars(export) | {"logged_at": utc_now()}
        try:
            with _write_lock:
                self._add_one(
                    {
                        _DOCUMENT_FIELD_NAMES.get(name, name): value
                        for name, value in entry.items()
                    }
                )
        except Exception as error:
            logger.warning(
                "Could not log the export of %s: %s", export.collection, error
            )

    @abstractmethod
    def _documents(self) -> DataFrame: ...

    @abstractmethod
    def _add_all(self, documents_df: DataFrame) -> None: ...

    @abstractmethod
    def _add_one(self, document: Mapping[str, object]) -> None: ...


@dataclass(frozen=True)
class FolderLog(RefreshLog):
    """A refresh log stored as JSON Lines, with one file per entry until compaction."""

    spark: SparkSession
    folder: VersionedFolder

    @property
    def path(self) -> str:
        return self.folder.place.uri

    def _documents(self) -> DataFrame:
        if not self.folder.find():
            return create_small_df(self.spark, [], _DOCUMENT_SCHEMA)
        return self.spark.read.json(self.path, _DOCUMENT_SCHEMA)

    def _add_all(self, documents_df: DataFrame) -> None:
        self.folder.patch(
            documents_df.write.option("ignoreNullFields", False).json, outdated=[]
        )

    def _add_one(self, document: Mapping[str, object]) -> None:
        self.folder.finish()
        log_dir = self.folder.place
        line = json.dumps(document, default=datetime.isoformat)
        (log_dir / f"entry-{uuid.uuid4().hex}.json").write_bytes(f"{line}\n".encode())
        file_names = list(log_dir.names())
        if len(file_names) < MAX_SMALL_FILES:
            return
        small_files = [
            name for name in file_names if (log_dir / name).size() < SMALL_FILE_BYTES
        ]
        if len(small_files) >= MAX_SMALL_FILES:
            lines_df = self.spark.read.text(
                [(log_dir / name).uri for name in small_files]
            )
            self.folder.patch(lines_df.coalesce(1).write.text, outdated=small_files)


@dataclass(frozen=True)
class ConnectorLog(RefreshLog):
    """A refresh log stored in the same data source as the published collections."""

    connector: Connector

    def _documents(self) -> DataFrame:
        return self.connector.read(LOG_COLLECTION, _DOCUMENT_SCHEMA)

    def _add_all(self, documents_df: DataFrame) -> None:
        self.connector.write(LOG_COLLECTION, documents_df, "append")

    def _add_one(self, document: Mapping[str, object]) -> None:
        self._add_all(
            create_small_df(self.connector.spark, [document], _DOCUMENT_SCHEMA)
        )
