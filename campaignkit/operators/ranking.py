"""Row numbers within groups that stay balanced when one group holds a large share of rows.

A plain ``row_number().over(Window.partitionBy(keys))`` sends every row of a group to one
task. Campaign forms have a nickname holding a tenth of all rows or more, so group sizes are
counted first (an aggregate with a map-side partial step). Groups up to ``HOT_GROUP_ROWS``
rows — what one task sorts comfortably — are numbered by the plain window. Larger groups are
range-partitioned on the full sort key instead, so each spreads over many tasks; a row's
number is then its position inside its task plus the rows of its group in earlier tasks.
Both parts come from small aggregates (one row per task and group), so no task ever holds a
whole large group.

The placed rows are checkpointed to the shared checkpoint folder before the small tables
are derived from them. Two separately planned copies of one range repartition may sample
different bounds, so every branch must read the same materialised placement; the
checkpoint also cuts the lineage a lost executor would otherwise recompute.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from campaignkit.session import checkpoint_root


def _partitions(df: DataFrame) -> int:
    return int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))


def _place(df: DataFrame, sort_key: list[Column], n: int) -> DataFrame:
    """Range-partition on ``sort_key``, sort each task, number rows within their task, materialise."""
    checkpoint_root(df.sparkSession)
    placed = (
        df.repartitionByRange(n, *sort_key)
        .sortWithinPartitions(*sort_key)
        .withColumn("_task", F.spark_partition_id())
        .withColumn(
            "_seq",
            F.monotonically_increasing_id()
            - F.shiftleft(F.spark_partition_id().cast("long"), 33),
        )
    )
    return placed.checkpoint(eager=True)


# Rows one task may sort for a single group; larger groups take the range-partitioned path.
HOT_GROUP_ROWS = 2_000_000
# Largest table of hot group keys broadcast to every task.
MAX_BROADCAST_KEYS = 100_000


def _null_safe(left: list[str], right: list[str]) -> Column:
    cond = None
    for a, b in zip(left, right):
        c = F.col(a).eqNullSafe(F.col(b))
        cond = c if cond is None else cond & c
    return cond


def group_row_number(
    df: DataFrame,
    keys: list[str],
    order: list[tuple[str, bool]],
    name: str = "row_number",
    id_col: str | None = None,
    partitions: int | None = None,
    hot_rows: int = HOT_GROUP_ROWS,
) -> DataFrame:
    """Add ``name``: the 1-based row number within ``keys`` under ``order``.

    ``order`` lists ``(column, ascending)`` pairs and must make the order total (end it with a
    unique column) so the numbering is deterministic and a retried task reproduces it
    exactly. Null keys form one group. With ``id_col`` (a unique column), large groups are
    numbered on a narrow projection and joined back on it.
    """
    sort = [F.col(c).asc_nulls_first() if up else F.col(c).desc_nulls_last() for c, up in order]
    sizes = df.groupBy(*keys).agg(F.count(F.lit(1)).alias("_rows"))
    hot = sizes.where(F.col("_rows") > hot_rows).select(*[F.col(k).alias(f"_hot{i}") for i, k in enumerate(keys)])
    window = Window.partitionBy(*keys).orderBy(*sort)
    if hot.limit(1).count() == 0:
        return df.withColumn(name, F.row_number().over(window).cast("int"))
    hot = hot.checkpoint(eager=True)
    if hot.count() <= MAX_BROADCAST_KEYS:
        hot = F.broadcast(hot)
    cond = _null_safe(keys, [f"_hot{i}" for i in range(len(keys))])
    cold = df.join(hot, cond, "left_anti").withColumn(name, F.row_number().over(window).cast("int"))
    large = df.join(hot, cond, "left_semi")
    if id_col is None:
        return cold.unionByName(_range_row_number(large, keys, sort, name, partitions))
    narrow_cols = list(dict.fromkeys([*keys, id_col, *[c for c, _ in order]]))
    ranks = _range_row_number(large.select(*narrow_cols), keys, sort, name, partitions).select(
        F.col(id_col).alias("_rid"), name
    )
    numbered = large.join(ranks, F.col(id_col) == F.col("_rid"), "inner").drop("_rid")
    return cold.unionByName(numbered)


def _range_row_number(
    df: DataFrame, keys: list[str], order: list[Column], name: str, partitions: int | None
) -> DataFrame:
    """Row numbers for large groups: range placement plus per-task offsets."""
    n = partitions or _partitions(df)
    sort_key = [F.col(k).asc_nulls_first() for k in keys] + list(order)
    placed = _place(df, sort_key, n)
    # One row per (task, group): where the group starts in that task and how many rows it has.
    pieces = placed.groupBy("_task", *keys).agg(
        F.min("_seq").alias("_first"), F.count(F.lit(1)).alias("_rows")
    )
    # A group spreads over at most ``n`` tasks, so this window is bounded by ``n`` rows.
    earlier = Window.partitionBy(*keys).orderBy("_task").rowsBetween(
        Window.unboundedPreceding, -1
    )
    pieces = pieces.select(
        F.col("_task").alias("_ptask"),
        *[F.col(k).alias(f"_pkey{i}") for i, k in enumerate(keys)],
        "_first",
        F.coalesce(F.sum("_rows").over(earlier), F.lit(0)).alias("_carry"),
    )
    cond = [F.col("_task") == F.col("_ptask")] + [
        F.col(k).eqNullSafe(F.col(f"_pkey{i}")) for i, k in enumerate(keys)
    ]
    joined = placed.join(pieces, cond, "inner")
    rank = (F.col("_seq") - F.col("_first") + F.col("_carry") + 1).cast("int")
    return joined.select(*[F.col(c) for c in df.columns], rank.alias(name))


def sort_rank(
    df: DataFrame,
    order: list[Column],
    keys: list[str],
    name: str = "sort_rank",
    partitions: int | None = None,
    hot_rows: int = HOT_GROUP_ROWS,
) -> DataFrame:
    """Add ``name``: SQL ``rank()`` over the whole table in ``order``, computed without one task.

    ``keys`` are the columns ``order`` sorts on; rows equal in them tie and share the position
    of the first of them. A table of at most ``hot_rows`` rows is ranked by one ordered
    window. Larger ones are range-partitioned on ``order``; the position of each
    task's first row comes from a table of one count per task, and the first position of each
    key from one row per (task, key). Those small tables join back on (task, key).
    """
    if df.count() <= hot_rows:
        # Small enough for one task: a single ordered window.
        return df.withColumn(name, F.rank().over(Window.orderBy(*order)).cast("bigint"))
    n = partitions or _partitions(df)
    # A tie-breaker lets the range bounds split a key repeated in a large share of the rows.
    tied = df.withColumn("_tie", F.monotonically_increasing_id())
    placed = _place(tied, [*order, F.col("_tie").asc()], n)
    per_task = placed.groupBy("_task").agg(F.count(F.lit(1)).alias("_rows"))
    # One row per task: the window over it is bounded by the partition count.
    offsets = per_task.select(
        F.col("_task").alias("_otask"),
        (F.sum("_rows").over(Window.orderBy("_task")) - F.col("_rows")).alias("_offset"),
    )
    pieces = placed.groupBy("_task", *keys).agg(F.min("_seq").alias("_first"))
    pieces = pieces.join(F.broadcast(offsets), F.col("_task") == F.col("_otask")).select(
        F.col("_task").alias("_ptask"),
        *[F.col(k).alias(f"_pkey{i}") for i, k in enumerate(keys)],
        (F.min(F.col("_offset") + F.col("_first")).over(Window.partitionBy(*keys)) + 1).alias("_rank"),
    )
    cond = [F.col("_task") == F.col("_ptask")] + [
        F.col(k).eqNullSafe(F.col(f"_pkey{i}")) for i, k in enumerate(keys)
    ]
    joined = placed.join(pieces, cond, "inner")
    return joined.select(*[F.col(c) for c in df.columns], F.col("_rank").cast("bigint").alias(name))


def running_max_before(
    df: DataFrame,
    keys: list[str],
    order: str,
    value: str,
    name: str,
    partitions: int | None = None,
    hot_rows: int = HOT_GROUP_ROWS,
) -> DataFrame:
    """Add ``name``: the largest ``value`` among earlier rows of the same group (by ``order``).

    ``order`` must be unique within a group. Groups up to ``hot_rows`` rows use a plain
    window; larger groups are range-partitioned on (keys, order), take the running maximum
    inside each task, and add the maximum of the group's rows in earlier tasks (one row per
    task and group, so that window is bounded by the partition count).
    """
    sizes = df.groupBy(*keys).agg(F.count(F.lit(1)).alias("_rows"))
    hot = sizes.where(F.col("_rows") > hot_rows).select(*[F.col(k).alias(f"_hot{i}") for i, k in enumerate(keys)])
    earlier = Window.partitionBy(*keys).orderBy(order).rowsBetween(Window.unboundedPreceding, -1)
    if hot.limit(1).count() == 0:
        return df.withColumn(name, F.max(value).over(earlier))
    hot = hot.checkpoint(eager=True)
    if hot.count() <= MAX_BROADCAST_KEYS:
        hot = F.broadcast(hot)
    cond = _null_safe(keys, [f"_hot{i}" for i in range(len(keys))])
    cold = df.join(hot, cond, "left_anti").withColumn(name, F.max(value).over(earlier))
    large = df.join(hot, cond, "left_semi")
    n = partitions or _partitions(df)
    placed = _place(large, [*[F.col(k).asc_nulls_first() for k in keys], F.col(order).asc()], n)
    pieces = placed.groupBy("_task", *keys).agg(F.max(value).alias("_piece_max"))
    before_task = Window.partitionBy(*keys).orderBy("_task").rowsBetween(Window.unboundedPreceding, -1)
    pieces = pieces.select(
        F.col("_task").alias("_ptask"),
        *[F.col(k).alias(f"_pkey{i}") for i, k in enumerate(keys)],
        F.max("_piece_max").over(before_task).alias("_carry"),
    )
    within = Window.partitionBy("_task", *keys).orderBy(order).rowsBetween(Window.unboundedPreceding, -1)
    local = placed.withColumn("_local", F.max(value).over(within))
    joined = local.join(
        pieces,
        [F.col("_task") == F.col("_ptask")] + [F.col(k).eqNullSafe(F.col(f"_pkey{i}")) for i, k in enumerate(keys)],
        "inner",
    )
    result = F.greatest(F.col("_local"), F.col("_carry"))
    return cold.unionByName(joined.select(*[F.col(c) for c in df.columns], result.alias(name)))


def with_source_order(
    df: DataFrame,
    order: list[tuple[str, bool]],
    name: str = "source_order",
    start: int = 1,
    partitions: int | None = None,
    hot_rows: int = HOT_GROUP_ROWS,
) -> DataFrame:
    """Add a dense input position (``start``, ``start + 1``, …) following ``order``.

    ``order`` (for example file path and row number) must be unique. Up to ``hot_rows`` rows
    are numbered by one ordered window; beyond that the rows are range-partitioned and each
    task adds the row count of the tasks before it, so no task holds the whole table.
    """
    sort = [F.col(c).asc_nulls_first() if up else F.col(c).desc_nulls_last() for c, up in order]
    if df.count() <= hot_rows:
        numbered = df.withColumn(name, F.row_number().over(Window.orderBy(*sort)))
    else:
        numbered = _range_row_number(df, [], sort, name, partitions)
    return numbered.withColumn(name, (F.col(name) + F.lit(start - 1)).cast("bigint"))
