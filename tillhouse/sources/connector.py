"""Read and write collections through any Spark data source, such as a document database."""

import logging
from collections.abc import Mapping
from dataclasses import dataclass

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from tillhouse.runtime import create_small_df

logger = logging.getLogger(__name__)

_NOT_FOUND_ERRORS = ("PATH_NOT_FOUND", "TABLE_OR_VIEW_NOT_FOUND")


@dataclass(frozen=True)
class Connector:
    """A Spark data source. ``{collection}`` in option values expands to the full collection name."""

    spark: SparkSession
    format: str
    options: Mapping[str, str]

    def read(self, collection: str, schema: StructType | None = None) -> DataFrame:
        """Read a collection, conformed to ``schema`` if given. A missing one reads as empty."""
        try:
            df = self.spark.read.load(format=self.format, **self._options(collection))
        except AnalysisException as error:
            if error.getCondition() not in _NOT_FOUND_ERRORS:
                raise
            logger.warning("Found no collection %s", collection)
            return (
                create_small_df(self.spark, [], schema)
                if schema
                else self.spark.range(0)
            )
        return df.to(schema) if schema else df

    def write(self, collection: str, df: DataFrame, mode: str) -> None:
        df.write.save(format=self.format, mode=mode, **self._options(collection))

    def _options(self, name: str) -> dict[str, str]:
        return {
            key: value.replace("{collection}", name)
            for key, value in self.options.items()
        }
