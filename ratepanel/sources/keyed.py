"""A table of current records: one row per key, updated by merging deliveries.

Of each key the latest version counts, whatever was merged before, so deliveries may be
split, repeated, late, or merged by several writers at once. A delivery is stored as a
layer (see :mod:`ratepanel.sources.layered`), so a small one rewrites little of a large table.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ratepanel.config import NATURAL_KEY
from ratepanel.operators.latest import latest_per_key, version_order
from ratepanel.sources.layered import LayeredTable


def _same_key(left: str, right: str) -> Column:
    return reduce(lambda a, b: a & b, [F.col(f"{left}.{c}").eqNullSafe(F.col(f"{right}.{c}")) for c in NATURAL_KEY])


def _versions(records: DataFrame) -> DataFrame:
    return records.select(*NATURAL_KEY, version_order().alias("version"))


class CurrentRecords(LayeredTable):
    def __init__(self, spark: SparkSession, root: str):
        super().__init__(spark, root, latest_per_key)

    def merge(self, delivery: DataFrame, labels: DataFrame | None = None) -> int | None:
        """Merge ``delivery`` and return the version that first holds it, or None if nothing was new.

        A delivery with ``labels`` (one column ``label``) is new unless all of them were merged before.
        """
        _, layers = self.state()
        if labels is not None:
            labels = labels.join(self.labels(layers), "label", "left_anti")
            if labels.isEmpty():
                return None
        newest = latest_per_key(delivery)
        # Labels tell that a delivery is new; readers pass over its records that are not the latest.
        if layers and labels is None:
            as_late = F.col("old.version") >= F.struct("new.Date", "new.ingested_at", "new.Id")
            newest = newest.alias("new").join(_versions(self.rows_of(layers)).alias("old"), _same_key("new", "old") & as_late, "left_anti")
        return self.add(newest, labels)

    def versions(self) -> DataFrame | None:
        """Key and version (``Date``, ``ingested_at``, ``Id``) of the current records, or None before the first merge."""
        rows = self.rows_of(self.state()[1])
        return rows if rows is None else latest_per_key(rows.select(*NATURAL_KEY, "Date", "ingested_at", "Id"))

    def read(self) -> DataFrame | None:
        """The current records, or None before the first merge.

        The largest layer is not shuffled: only the keys of the others, usually few, are looked up in it.
        """
        _, layers = self.state()
        if len(layers) < 2:
            return self.rows_of(layers)
        *small, large = sorted(layers, key=lambda layer: layer["rows"])
        base, recent = self.rows_of([large]), latest_per_key(self.rows_of(small))
        changes = _versions(recent).alias("new")
        order = F.struct("old.Date", "old.ingested_at", "old.Id")
        untouched = base.alias("old").join(changes, _same_key("old", "new") & (F.col("new.version") >= order), "left_anti")
        later = _versions(base).alias("old").join(changes, _same_key("old", "new") & (F.col("old.version") > F.col("new.version")), "left_semi")
        return untouched.unionByName(recent.alias("new").join(later.alias("old"), _same_key("new", "old"), "left_anti"),
                                     allowMissingColumns=True)
