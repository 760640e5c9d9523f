"""Collecting fetched batches into one table although some are broken or missing.

Each batch is landed by a write of its own, so a broken file costs only its batch. The report of a collection is written
last and lists what each batch gave; readers see the batches of the last complete report. An outage thereby stays visible
instead of looking like days without news.
"""

from __future__ import annotations

import datetime
import uuid
from collections.abc import Mapping
from concurrent.futures import ThreadPoolExecutor

from py4j.protocol import Py4JJavaError
from pyspark.errors import AnalysisException, PySparkException
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from shockcast.sources.store import TableStore

#: Batches that are landed at the same time.
AT_ONCE = 8
REPORT = "batch date, status string, reason string, folder string"


class CollectedBatches:
    """The table ``name`` in ``store``: all readable batches, repeated rows included, with their ``batch`` date."""

    def __init__(self, store: TableStore, name: str, schema: StructType):
        self.store, self.name, self.schema = store, name, StructType([*schema])  # a copy: StructType.add changes its object

    def collect(self, batches: Mapping[datetime.date, str]) -> DataFrame:
        """Land the files of each batch (by date) and return the :meth:`report`.

        Only missing and unreadable input is passed over; any other failure, such as a full disk, is raised.
        A file of no bytes gives a batch that was read and has no rows.
        """
        folder = f"rows-{uuid.uuid4().hex}"

        def land(batch: datetime.date) -> tuple[datetime.date, str, str | None, str]:
            status, reason = "read", None
            try:
                self.store.write(self.store.spark.read.schema(self.schema).parquet(batches[batch]), f"{self.name}/{folder}/batch={batch}")
            except AnalysisException as failure:
                if failure.getCondition() != "PATH_NOT_FOUND":
                    raise
                status, reason = "absent", "no file"
            except (PySparkException, Py4JJavaError) as failure:
                told = [line for line in str(failure).splitlines() if "FAILED_READ_FILE" in line]
                if not told:
                    raise
                status, reason = "unreadable", told[0].strip()
            return batch, status, reason, folder

        with ThreadPoolExecutor(AT_ONCE) as pool:
            outcomes = list(pool.map(land, sorted(batches)))
        number = max(self.store.completed(self.name, "report", begun=True), default=0) + 1
        self.store.write(self.store.spark.createDataFrame(outcomes, REPORT).coalesce(1), f"{self.name}/report={number}")
        return self.report()

    def report(self) -> DataFrame:
        """batch, status (``read``, ``unreadable`` or ``absent``) and reason of the last collection."""
        return self._last().drop("folder")

    def _last(self) -> DataFrame:
        number = max(self.store.completed(self.name, "report"), default=0)
        return self.store.read(f"{self.name}/report={number}") if number else self.store.spark.createDataFrame([], REPORT)

    def read(self) -> DataFrame:
        """All rows of the batches that could be read; none if there is no such batch."""
        landed = self._last().where("status = 'read'").collect()
        schema = StructType([*self.schema]).add("batch", "date")
        if not landed:
            return self.store.spark.createDataFrame([], schema)
        root = f"{self.store.path(self.name)}/{landed[0].folder}"
        return self.store.spark.read.schema(schema).option("basePath", root).parquet(*(f"{root}/batch={row.batch}" for row in landed))


def batch_summary(collected: CollectedBatches, key: str) -> DataFrame:
    """batch, status, rows and the number of different ``key`` of each batch of the last collection."""
    counts = collected.read().groupBy("batch").agg(F.count(F.lit(1)).alias("rows"), F.count_distinct(key).alias("keys"))
    return collected.report().join(counts, "batch", "left").select(
        "batch", "status", *(F.coalesce(c, F.lit(0)).alias(c) for c in ("rows", "keys")))
