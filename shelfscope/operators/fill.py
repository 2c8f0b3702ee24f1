"""Carry the latest event forward through an ordered sequence, at any scale.

Many questions about a line-oriented dump are "what is the latest event at
or before this line?": which record a line belongs to, whether it falls in
a block of path or review lines.  A window over a whole file would put the
file in one task; instead the order is cut into fixed-size blocks.  Each
block takes the last event of the blocks before it (a small per-block
table, computed with partial aggregation) and fills within itself with a
window partitioned by (part, block).  Work per task is bounded by the
block size however large a file or a record grows.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

BLOCK = "_blk"


def with_block(df: DataFrame, order: str, block_size: int) -> DataFrame:
    """Add the block number of each row: ``order div block_size``."""
    return df.withColumn(BLOCK, F.floor(F.col(order) / F.lit(block_size)).cast("long"))


def block_carry(events: DataFrame, spans: DataFrame, part: list[str], order: str, value: str) -> DataFrame:
    """Per (part, block): the last non-NULL event of the blocks strictly before it.

    ``events`` holds the event rows with their block; ``spans`` gives the
    first and last block of every part (``_lo``, ``_hi``).  Both are small:
    one row per event and one per part.
    """
    last = events.groupBy(*part, BLOCK).agg(F.max_by(F.col(value), F.col(order)).alias("_last"))
    blocks = spans.select(*part, F.explode(F.sequence("_lo", "_hi")).alias(BLOCK))
    before = Window.partitionBy(*part).orderBy(BLOCK).rowsBetween(Window.unboundedPreceding, -1)
    return (blocks.join(last, [*part, BLOCK], "left")
            .select(*part, BLOCK, F.last("_last", ignorenulls=True).over(before).alias("_carry")))


def spans_of(df: DataFrame, part: list[str]) -> DataFrame:
    """First and last block of every part."""
    return df.groupBy(*part).agg(F.min(BLOCK).alias("_lo"), F.max(BLOCK).alias("_hi"))


def fill_forward(rows: DataFrame, events: DataFrame, part: list[str], order: str, value: str,
                 out: str, block_size: int, spans: DataFrame | None = None) -> DataFrame:
    """Give every row of ``rows`` the latest event at or before it, as column ``out``.

    ``rows`` and ``events`` both carry ``part`` and ``order``; ``events``
    also carries ``value`` (non-NULL).  An event and a row at the same
    position count as event-then-row.  Rows before the first event of
    their part get NULL.  Both inputs must already hold the block column
    (see ``with_block``).
    """
    spans = spans if spans is not None else spans_of(rows, part)
    carry = block_carry(events, spans, part, order, value)
    tagged = (rows.withColumn("_ev", F.lit(None).cast(events.schema[value].dataType))
              .withColumn("_is_event", F.lit(0)))
    ev = events.select(*part, BLOCK, order, F.col(value).alias("_ev"), F.lit(1).alias("_is_event"))
    pad = [F.lit(None).cast(f.dataType).alias(f.name) for f in tagged.schema.fields
           if f.name not in set(ev.columns)]
    both = tagged.unionByName(ev.select(*ev.columns, *pad))
    within = Window.partitionBy(*part, BLOCK).orderBy(F.col(order), F.col("_is_event").desc()).rowsBetween(
        Window.unboundedPreceding, Window.currentRow)
    filled = (both.join(carry, [*part, BLOCK], "left")
              .withColumn(out, F.coalesce(F.last("_ev", ignorenulls=True).over(within), F.col("_carry"))))
    return filled.where(F.col("_is_event") == 0).drop("_ev", "_is_event", "_carry")

