"""Tables kept in versions, each rewriting only the months that changed.

A version is an index: for every month, the folder that holds its rows and a digest of them. Publishing compares
digests, writes the months that differ into a new folder and then writes the new index. Only a complete index
counts, so a write that fails half way leaves the last version as it was, and earlier versions stay readable.
"""

from __future__ import annotations

import datetime
import uuid
from collections.abc import Collection, Sequence

from pyspark.sql import DataFrame, Row
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from shockcast.sources.store import TableStore

MONTH = "stored_month"
#: Month that rows without a date are kept in.
UNDATED = datetime.date(1700, 1, 1)
INDEX = f"{MONTH} date, folder string, rows long, digest string"


def month_of(date: str) -> F.Column:
    return F.coalesce(F.trunc(date, "month").cast("date"), F.lit(UNDATED))


class VersionedTable:
    """A table of ``schema`` in ``store`` with a date column, stored by month.

    An index has one row per month, so it stays small however many rows there are.
    """

    def __init__(self, store: TableStore, name: str, schema: StructType, date: str = "date"):
        self.store, self.name, self.schema, self.date = store, name, schema, date

    def versions(self) -> list[int]:
        """Numbers of the complete versions, oldest first."""
        return self.store.completed(self.name, "version")

    def index(self, version: int | None = None) -> dict[datetime.date, Row]:
        """What a version (by default the last) holds for each month."""
        version = version or max(self.versions(), default=0)
        rows = self.store.read(f"{self.name}/version={version}").collect() if version else []
        return {row[MONTH]: row for row in rows}

    def read(self, version: int | None = None, months: Collection[datetime.date] | None = None) -> DataFrame:
        """Rows of a version (by default the last), of some months only if given. Without any version it is empty."""
        held = [row for month, row in self.index(version).items() if months is None or month in months]
        if not held:
            return self.store.spark.createDataFrame([], self.schema)
        root = self.store.path(self.name)
        return self.store.spark.read.schema(self.schema).parquet(*(f"{root}/{row.folder}/{MONTH}={row[MONTH].isoformat()}" for row in held))

    def publish(self, rows: DataFrame, months: Collection[datetime.date] | None = None) -> int:
        """Make ``rows`` the table's content, and return the new version's number.

        With ``months``, ``rows`` are all rows of these months, and the others stay as they are. Months whose rows are
        the same as before, in whatever order, aren't written again.
        """
        names = self.schema.names
        held = rows.select(*names).withColumn(MONTH, month_of(self.date)).persist()
        try:
            codes = [F.sum(F.xxhash64(F.lit(seed), *names).cast("decimal(38,0)")).cast("string") for seed in (1, 2)]
            found = held.groupBy(MONTH).agg(F.count(F.lit(1)).alias("rows"), F.concat_ws(":", *codes).alias("digest")).collect()
            before = self.index()
            same = lambda row: row[MONTH] in before and (before[row[MONTH]].rows, before[row[MONTH]].digest) == (row.rows, row.digest)
            changed = [row for row in found if not same(row)]
            folder = f"rows-{uuid.uuid4().hex}"
            if changed:
                (held.where(F.col(MONTH).isin([row[MONTH] for row in changed])).hint("rebalance", MONTH)
                 .sortWithinPartitions(MONTH, *names[:-1]).write.partitionBy(MONTH).parquet(f"{self.store.path(self.name)}/{folder}"))
        finally:
            held.unpersist()
        kept = {month: row for month, row in before.items() if months is not None and month not in months}
        kept |= {row[MONTH]: before[row[MONTH]] for row in found if same(row)}
        kept |= {row[MONTH]: (row[MONTH], folder, row.rows, row.digest) for row in changed}
        number = max(self.store.completed(self.name, "version", begun=True), default=0) + 1
        index = self.store.spark.createDataFrame([tuple(row) for row in kept.values()], INDEX)
        self.store.write(index.coalesce(1), f"{self.name}/version={number}", mode="error")
        return number

    def changes(self, older: int | None, newer: int, keys: Sequence[str], value: str, tolerance: float = 1e-9) -> DataFrame:
        """month, cells, added, removed and changed: what ``newer`` changed, for every month of either version.

        ``older`` is None for an empty table. A value has changed when it differs by more than ``tolerance`` of the
        larger absolute value. Months that share their files are not read.
        """
        old, new = self.index(older) if older else {}, self.index(newer)
        shared = {m for m in old.keys() & new.keys() if old[m].folder == new[m].folder}
        counts = self.store.spark.createDataFrame([(m, new[m].rows, 0, 0, 0) for m in sorted(shared)], "month date, cells long, added long, removed long, changed long")
        side = lambda version, index, name: (self.read(version, index.keys() - shared) if version else self.read(newer, ())).select(*keys, F.col(value).alias(name), F.lit(True).alias(f"in_{name}"))
        both = side(older, old, "before").join(side(newer, new, "after"), list(keys), "full")
        apart = F.abs(F.col("after") - F.col("before")) > tolerance * F.greatest(F.abs("after"), F.abs("before"))
        count = lambda case: F.count_if(F.coalesce(case, F.lit(False)))
        was, now = F.col("in_before").isNotNull(), F.col("in_after").isNotNull()
        compared = both.groupBy(month_of(self.date).alias("month")).agg(
            count(now).alias("cells"), count(now & ~was).alias("added"), count(was & ~now).alias("removed"), count(was & now & apart).alias("changed"))
        return counts.unionByName(compared)
