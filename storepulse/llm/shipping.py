"""Making this package importable in Spark's Python workers.

Workers keep loaded tokenizers and tables between tasks, which needs real
imports.  ``ship_package`` hands the package to the session's executors, so
that it has to be installed only where the job is started.
"""

from __future__ import annotations

import tempfile
import zipfile
from functools import lru_cache
from pathlib import Path

from pyspark.sql import SparkSession

BATCH_ROWS = "spark.sql.execution.arrow.maxRecordsPerBatch"
TEXTS_IN_BATCH = 1000
PACKAGE = Path(__file__).resolve().parents[1]


@lru_cache(maxsize=None)
def _ship(application_id: str) -> None:
    archive = Path(tempfile.mkdtemp(prefix="storepulse-")) / "storepulse.zip"
    with zipfile.ZipFile(archive, "w") as out:
        for source in sorted(PACKAGE.rglob("*.py")):
            out.write(source, source.relative_to(PACKAGE.parent))
    SparkSession.active().sparkContext.addPyFile(str(archive))


def ship_package(spark: SparkSession) -> SparkSession:
    """Ships the package once for each Spark application, and has texts handed to Python in small batches."""
    _ship(spark.sparkContext.applicationId)
    if int(spark.conf.get(BATCH_ROWS)) > TEXTS_IN_BATCH:
        spark.conf.set(BATCH_ROWS, str(TEXTS_IN_BATCH))
    return spark
