"""Global, gap-free row numbering without a single-partition window.

``row_number() over (order by ...)`` without a partition moves every row into
one task. Instead the rows are range-partitioned on the ordering (with a
unique tie-breaker, so a hot value still splits across partitions), sorted
within each partition and numbered locally. The partitioned result is
checkpointed so the per-partition counts and the final numbers see the very
same partitions; then each partition's offset is joined on. Only one count per
(partition, group) reaches the driver and goes out again as a small table.
"""

from __future__ import annotations

from collections import defaultdict
from itertools import accumulate

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from segmint.session import cut_lineage

_PART = "_range_part"
_LOCAL = "_range_local"
_OFFSET = "_range_offset"


def _partitions(df: DataFrame, num_partitions: int | None) -> int:
    if num_partitions:
        return num_partitions
    return int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))


def _ranged(df: DataFrame, order_cols: list[Column], num_partitions: int | None) -> DataFrame:
    n = _partitions(df, num_partitions)
    ranged = (df.repartitionByRange(n, *order_cols)
              .sortWithinPartitions(*order_cols)
              .withColumn(_PART, F.spark_partition_id())
              .withColumn(_LOCAL, F.monotonically_increasing_id()
                          - F.shiftleft(F.spark_partition_id().cast("long"), 33)))
    return cut_lineage(ranged)


def _with_offsets(ranged: DataFrame, offsets: list[tuple], group_col: str | None, name: str) -> DataFrame:
    """Local numbers plus the offset of each (partition, group), of which there are few."""
    fields = [T.StructField("_part", T.IntegerType()), T.StructField(_OFFSET, T.LongType())]
    if group_col:
        fields.append(T.StructField("_group", ranged.schema[group_col].dataType))
    table = F.broadcast(ranged.sparkSession.createDataFrame(offsets, T.StructType(fields)))
    matches = F.col(_PART) == F.col("_part")
    if group_col:
        matches = matches & F.col(group_col).eqNullSafe(F.col("_group"))
    return (ranged.join(table, matches)
            .withColumn(name, (F.col(_LOCAL) + F.col(_OFFSET)).cast("long"))
            .drop(_PART, _LOCAL, *[f.name for f in fields]))


def _cols(cols) -> list[Column]:
    return [F.col(c) if isinstance(c, str) else c for c in cols]


def with_global_position(df: DataFrame, order_by: list, name: str = "pos",
                         num_partitions: int | None = None) -> DataFrame:
    """Add a zero-based position following ``order_by``, which must order rows totally."""
    ranged = _ranged(df, _cols(order_by), num_partitions)
    counts = {r[_PART]: r["n"] for r in ranged.groupBy(_PART).agg(F.count(F.lit(1)).alias("n")).collect()}
    before = accumulate((counts[p] for p in sorted(counts)), initial=0)
    return _with_offsets(ranged, list(zip(sorted(counts), before)), None, name)


def number_within_groups(df: DataFrame, group_col: str, order_by: list, name: str = "sno",
                         num_partitions: int | None = None) -> tuple[DataFrame, dict]:
    """Zero-based numbering restarting for each value of ``group_col``.

    Returns the numbered frame and the row count of every group. One range
    partitioning over ``(group_col, *order_by)`` serves all groups. Inside a
    partition rows are sorted by group first, so a row's number is its local
    index, plus the group's rows in earlier partitions, minus the rows of
    smaller groups in its own partition. ``group_col`` may be a struct; it is meant
    for few groups, such as metrics, dates or report grains.
    """
    ranged = _ranged(df, _cols([group_col, *order_by]), num_partitions)
    rows = ranged.groupBy(_PART, group_col).agg(F.count(F.lit(1)).alias("n")).collect()
    per_part = defaultdict(dict)
    for r in rows:
        per_part[r[_PART]][r[group_col]] = r["n"]
    seen = defaultdict(int)
    offsets = []
    for p in sorted(per_part):
        smaller = 0
        for g in sorted(per_part[p]):
            offsets.append((p, seen[g] - smaller, g))
            smaller += per_part[p][g]
            seen[g] += per_part[p][g]
    return _with_offsets(ranged, offsets, group_col, name), dict(seen)
