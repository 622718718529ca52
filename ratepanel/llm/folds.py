"""Which labelled documents a model may learn from."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

FOLDS = 5


def held_out(doc_id: Column) -> Column:
    """True for the fifth of the documents whose labels no model sees; a null id is held out."""
    return F.coalesce(F.crc32(doc_id.cast("string").cast("binary")) % FOLDS == 0, F.lit(True))


def bounded_sample(labelled: DataFrame, label: str, rows_per_label: int) -> DataFrame:
    """About ``rows_per_label`` rows of each value of ``label``, the same ones on every run.

    Counts are taken per label, of which there are few; rows are chosen by the
    hash of ``doc_id``, so the sample does not depend on how the table is split.
    """
    counts = labelled.groupBy(label).count().collect()
    if not counts:
        return labelled.limit(0)
    shares = F.create_map(*[F.lit(x) for row in counts for x in (row[0], min(1.0, rows_per_label / row[1]))])
    place = F.pmod(F.xxhash64("doc_id"), F.lit(1_000_000)) / 1_000_000
    return labelled.where(place < shares[F.col(label)]).limit(2 * rows_per_label * len(counts))
