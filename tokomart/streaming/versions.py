"""A stored table that micro-batches merge into, keeping what each of them brought.

A merge writes the batch's own rows into a folder named by the batch and then records
which folders make up the table. Readers follow that record and resolve the rows of a
key, so the table is whole and current after every batch: a merge that stops part-way
is never seen, and one that runs again replaces its own folder and starts from the same
rows. Folders are folded together as they add up, so that each row is written again only
a few times however many batches there are, and readers find few folders.
"""

from __future__ import annotations

import os
from collections.abc import Callable

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

#: Folders of one level that are kept side by side; the next merge folds them into one of the level above.
FOLDERS = 8


class VersionedTable:
    """``path`` is the table's own folder; ``resolve`` reduces all rows of a key to those that count."""

    def __init__(self, spark: SparkSession, path: str, schema: T.StructType, resolve: Callable[[DataFrame], DataFrame],
                 folders: int = FOLDERS):
        self.spark, self.path, self.schema, self.resolve, self.folders = spark, path, schema, resolve, folders

    def _record(self, before: int | None = None) -> dict[int, int]:
        """The level of each folder in the table, as of the last merge, or the last one before a batch."""
        try:
            records = self.spark.read.schema("written bigint, level int, batch bigint").parquet(os.path.join(self.path, "record"))
        except AnalysisException:  # nothing has been merged yet
            return {}
        if before is not None:
            records = records.where(F.col("batch") < before)
        last = records.agg(F.max("batch")).first()[0]
        return {row.written: row.level for row in records.where(F.col("batch") == last).collect()}

    def _stored(self, written: list[int]) -> DataFrame:
        if not written:
            return self.spark.createDataFrame([], self.schema)
        return self.spark.read.schema(self.schema).parquet(*[os.path.join(self.path, "rows", f"batch={w}") for w in sorted(written)])

    def rows(self) -> DataFrame:
        """The table as the last merge left it; empty before the first."""
        return self.resolve(self._stored(list(self._record())))

    def merge(self, batch: DataFrame, batch_id: int) -> None:
        """Add the batch's rows to the table."""
        known, level, folded = self._record(before=batch_id), 0, []
        while len(full := [w for w, at in known.items() if at == level]) >= self.folders:
            folded, level = folded + full, level + 1
        rows = self.resolve(self._stored(folded).unionByName(batch)) if folded else batch
        rows.write.mode("overwrite").parquet(os.path.join(self.path, "rows", f"batch={batch_id}"))
        record = [(w, at) for w, at in known.items() if w not in folded] + [(batch_id, level)]
        self.spark.createDataFrame(record, "written bigint, level int").coalesce(1).write.mode("overwrite").parquet(
            os.path.join(self.path, "record", f"batch={batch_id}"))
