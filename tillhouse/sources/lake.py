"""The data lake: bronze, silver and gold layers plus the serving store."""

from dataclasses import dataclass

from pyspark.sql import SparkSession

from tillhouse.schemas import DEFAULT_PREFIX
from tillhouse.sources.layer import Layer
from tillhouse.sources.serving import FolderStore, ServingStore


@dataclass(frozen=True)
class Lake:
    """All output locations of a full pipeline run. Each may be on a different file system."""

    bronze: Layer
    silver: Layer
    gold: Layer
    store: ServingStore

    @classmethod
    def at(
        cls,
        spark: SparkSession,
        root: str,
        format: str = "parquet",
        prefix: str = DEFAULT_PREFIX,
    ) -> "Lake":
        """Return a lake under ``root``. Silver and gold use ``format``; bronze is always Parquet."""
        return cls(
            bronze=Layer(spark, f"{root}/bronze"),
            silver=Layer(spark, f"{root}/silver", format),
            gold=Layer(spark, f"{root}/gold", format),
            store=FolderStore(spark, f"{root}/serving", prefix),
        )
