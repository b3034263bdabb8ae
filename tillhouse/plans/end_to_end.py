"""Run all pipeline stages in a single Spark application."""

import logging
from collections.abc import Sequence
from datetime import datetime

from pyspark.sql import DataFrame

from tillhouse.plans.bronze import Source, run_bronze
from tillhouse.plans.gold import run_gold
from tillhouse.plans.publish import run_publish
from tillhouse.plans.silver import run_silver
from tillhouse.sources.csv_folder import MissingSourceError
from tillhouse.sources.lake import Lake

logger = logging.getLogger(__name__)

STAGES = ("bronze", "silver", "gold", "publish")


class StageError(RuntimeError):
    """Raised when a stage fails. Upstream layers are intact, so the run can resume at ``stage``."""

    def __init__(self, stage: str, cause: Exception):
        super().__init__(f"The {stage} stage failed: {cause}")
        self.stage = stage


def run_all(
    source: Source | None,
    lake: Lake,
    as_of: datetime | None = None,
    start_at: str = "bronze",
    date_formats: Sequence[str] = (),
    multiline: bool = False,
) -> DataFrame:
    """Run the pipeline from source files to published collections and return ``run_publish``'s report.

    Each stage reads only the previous stage's stored output, so a failed run can resume at the
    failed stage. ``source`` is required only when starting at bronze.

    :raises StageError: on the first stage failure. An individual export failure is only reported.
    """
    if start_at == "bronze" and source is None:
        raise MissingSourceError("A run that starts at the bronze stage needs a source")
    jobs = {
        "bronze": lambda: run_bronze(source, lake.bronze, multiline),
        "silver": lambda: run_silver(
            lake.bronze, lake.silver, as_of, date_formats=date_formats
        ),
        "gold": lambda: run_gold(lake.silver, lake.gold),
        "publish": lambda: run_publish(lake.gold, lake.store),
    }
    results = {}
    for stage in STAGES[STAGES.index(start_at) :]:
        logger.info("Starting the %s stage", stage)
        try:
            results[stage] = jobs[stage]()
        except Exception as error:
            raise StageError(stage, error) from error
    return results["publish"]
