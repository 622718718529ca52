"""A stored table in slices that are replaced one by one.

Each commit names the folder that holds each slice, so a change rewrites the slices it
touches and leaves the others where they are.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from ratepanel.sources.commits import CommitLog


class SlicedTable:
    """Rows have a column ``slice``, a text that can name a folder."""

    def __init__(self, spark: SparkSession, root: str, schema: str):
        self.spark = spark
        self.root = root.rstrip("/")
        self.schema = StructType.fromDDL(f"{schema}, slice string")
        self.commits = CommitLog(spark, root)

    def state(self) -> tuple[int, dict]:
        """The latest version (0: none) and what it recorded: ``slices`` with their folders, and ``note``."""
        version = self.commits.last()
        return version, self.commits.entry(version) if version else {"slices": {}, "note": None}

    def read(self, slices: set[str] | None = None, state: dict | None = None) -> DataFrame:
        """The table, or only some of its slices."""
        folders = (self.state()[1] if state is None else state)["slices"]
        paths = [f"{self.root}/{folder}/slice={name}" for name, folder in sorted(folders.items()) if slices is None or name in slices]
        if not paths:
            return self.spark.createDataFrame([], self.schema)
        rows = self.spark.read.schema(StructType([*self.schema.fields[:-1]])).parquet(*paths)
        return rows.withColumn("slice", F.regexp_extract(F.col("_metadata.file_path"), "slice=([^/]*)/[^/]*$", 1))

    def replace(self, rows: DataFrame, slices: set[str], note, after: int, gone: set[str] = frozenset()) -> int | None:
        """Replace ``slices`` by those in ``rows``, unless the table has changed since version ``after`` (then None).

        ``rows`` must hold rows of each of them. Slices ``gone`` are no longer part of the
        table. ``note`` is kept with the commit.
        """
        folder = f"data-{uuid.uuid4().hex}"
        rows.select(*self.schema.names).hint("rebalance", "slice").write.partitionBy("slice").parquet(f"{self.root}/{folder}")
        version, state = self.state()
        kept = {name: at for name, at in state["slices"].items() if name not in gone}
        entry = {"slices": {**kept, **{name: folder for name in slices}}, "note": note}
        return version + 1 if version == after and self.commits.add(version + 1, entry) else None
