"""Bounded training samples: whichever the size of the corpus, at most so many rows a class."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def class_sample(labelled: DataFrame, label: str, per_class: int, max_classes: int = 1000) -> DataFrame:
    """``doc_id`` and ``label`` of about ``per_class`` rows of each label, chosen by a hash of the id.

    Rows without id or label are left out, and an id counts once. The most
    frequent ``max_classes`` labels are used, so the sample has a fixed bound.
    """
    rows = labelled.where(F.col("doc_id").isNotNull() & F.col(label).isNotNull()).select("doc_id", label)
    counts = rows.groupBy(label).count().orderBy(F.desc("count"), label).limit(max_classes).collect()
    if not counts:
        return rows.limit(0)
    shares = F.create_map(*[F.lit(x) for r in counts for x in (r[0], min(1.0, per_class / r[1]))])
    place = F.pmod(F.xxhash64(F.col("doc_id"), F.lit(7)), F.lit(1 << 20)) / float(1 << 20)
    return rows.where(place < shares[F.col(label)]).dropDuplicates(["doc_id"])
