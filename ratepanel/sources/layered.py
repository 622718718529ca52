"""A stored table that grows by small layers.

Each change is written as a layer of its own; readers combine the layers. A layer takes
in those that are no larger than itself once there are ``FEW`` of them, so the number of
layers grows with the logarithm of the table's size, and a row is rewritten even less
often. Small changes to a large table stay small. Layers can be added in any order and by several writers at once: a
writer that loses a commit number adds its layer to the winner's.

A change can carry labels, such as the files it was made from, that tell a later run
what is already in the table.
"""

from __future__ import annotations

import uuid
from collections.abc import Callable
from datetime import timedelta
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from ratepanel.sources.commits import CommitLog, unused_folders

LABELS = "label string"

# So many layers must be there to take in before any is rewritten.
FEW = 3


class LayeredTable:
    """``combine`` turns the rows of some layers into those that one layer with all of them would hold."""

    def __init__(self, spark: SparkSession, root: str, combine: Callable[[DataFrame], DataFrame] = lambda rows: rows,
                 partition_by: tuple[str, ...] = ()):
        self.spark = spark
        self.root = root.rstrip("/")
        self.combine = combine
        self.partition_by = partition_by
        self.commits = CommitLog(spark, root)

    def current_version(self) -> int | None:
        return self.commits.last() or None

    def state(self) -> tuple[int, list[dict]]:
        """The latest version (0: none) and its layers, each with ``folder``, ``schema``, ``rows`` and ``labelled``."""
        version = self.commits.last()
        return version, self.commits.entry(version)["layers"] if version else []

    def rows_of(self, layers: list[dict]) -> DataFrame | None:
        """The rows of some layers, one after another."""
        read = [self.spark.read.schema(StructType.fromJson(layer["schema"])).parquet(f"{self.root}/{layer['folder']}/rows") for layer in layers]
        return reduce(lambda a, b: a.unionByName(b, allowMissingColumns=True), read) if read else None

    def labels(self, layers: list[dict] | None = None) -> DataFrame:
        """The labels of all changes, or of some layers."""
        layers = self.state()[1] if layers is None else layers
        paths = [f"{self.root}/{layer['folder']}/labels" for layer in layers if layer["labelled"]]
        return self.spark.read.schema(LABELS).parquet(*paths) if paths else self.spark.createDataFrame([], LABELS)

    def _write(self, rows: DataFrame, labels: DataFrame | None) -> dict:
        folder = f"data-{uuid.uuid4().hex}"
        rows.write.partitionBy(*self.partition_by).option("compression", "zstd").parquet(f"{self.root}/{folder}/rows")
        if labels is not None:
            labels.select("label").write.parquet(f"{self.root}/{folder}/labels")
        layer = {"folder": folder, "schema": rows.schema.jsonValue(), "labelled": labels is not None}
        return {**layer, "rows": self.rows_of([layer]).count()}

    def add(self, rows: DataFrame, labels: DataFrame | None = None, after: int | None = None) -> int | None:
        """Add a layer and return the version that first holds it; None without rows and labels.

        With ``after``, only if that version is still the latest; else None, and nothing is added.
        """
        own = self._write(rows, labels)
        if not own["rows"] and labels is None:
            return None
        joined, taken = own, []
        while True:
            version, layers = self.state()
            if after is not None and version != after:
                return None
            if any(layer not in layers for layer in taken):  # another writer has taken them in meanwhile
                joined, taken = own, []
            if joined is own and (taken := self._smaller(own, layers)):
                parts = [own, *taken]
                known = self.labels(parts).distinct() if any(layer["labelled"] for layer in parts) else None
                joined = self._write(self.combine(self.rows_of(parts)), known)
            kept = [layer for layer in layers if layer not in taken]
            if self.commits.add(version + 1, {"layers": [*kept, joined]}):
                return version + 1

    @staticmethod
    def _smaller(own: dict, layers: list[dict]) -> list[dict]:
        """The layers that a new one takes in: while the next larger one is not larger than all so far together."""
        taken, rows = [], own["rows"]
        for layer in sorted(layers, key=lambda layer: layer["rows"]):
            if layer["rows"] > rows:
                break
            taken.append(layer)
            rows += layer["rows"]
        return taken if len(taken) >= FEW else []

    def read(self) -> DataFrame | None:
        """All rows of the table, or None before the first change."""
        _, layers = self.state()
        rows = self.rows_of(layers)
        return rows if rows is None or len(layers) == 1 else self.combine(rows)

    def leftovers(self, older_than: timedelta) -> list[str]:
        """Old folders of layers that are no longer part of the table; see :func:`unused_folders`."""
        return unused_folders(self.spark, self.root, {layer["folder"] for layer in self.state()[1]}, older_than)
