"""Ordered operations over an entity-by-period panel.

The analysis asks for "the first row" of a lot or site in several places.  An
order is a sequence of ``(column, "asc" | "desc")`` pairs; NULLs always sort
last.  Input rows carry a unique ``src_row`` so every order used here is total:

* ``NEWEST`` - year descending, then input position ascending.
* ``CHRONO`` - year ascending, then input position ascending.

Two strategies are used, chosen for how they behave when one key holds a large
share of all rows:

* :func:`keep_first` keeps one row per key with ``row_number() == 1``.  Spark
  plans this with a partial ``WindowGroupLimit`` before the shuffle, so every
  map task forwards at most one row per key and a hot key never reaches a
  single task whole.
* :func:`flag_first` marks the first row but keeps all rows.  It aggregates
  the smallest position per key (partial aggregation, again one row per key
  per map task) and joins it back; adaptive execution splits a skewed join
  partition, which a window over the hot key could not do.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from lotshift.session import cut_lineage

Order = Sequence[tuple[str, str]]

NEWEST: Order = (("year", "desc"), ("src_row", "asc"))
CHRONO: Order = (("year", "asc"), ("src_row", "asc"))


def sort_columns(order: Order) -> list[Column]:
    """Sort expressions for ``order`` with NULLs last in both directions."""
    cols = []
    for name, direction in order:
        if direction == "asc":
            cols.append(F.asc_nulls_last(name))
        elif direction == "desc":
            cols.append(F.desc_nulls_last(name))
        else:
            raise ValueError(f"direction must be 'asc' or 'desc', not {direction!r}")
    return cols


def position(order: Order) -> Column:
    """A struct whose ascending order is ``order`` (numeric columns only).

    Each column contributes a NULL flag (so NULLs sort last) and its value,
    negated for a descending column.  ``min``/``max``/``min_by``/``max_by`` over
    this struct find first and last rows with plain aggregation.
    """
    fields = []
    for i, (name, direction) in enumerate(order):
        c = F.col(name)
        value = c if direction == "asc" else -c
        fields += [c.isNull().alias(f"n{i}"), value.alias(f"v{i}")]
    return F.struct(*fields)


def keep_first(df: DataFrame, keys: Sequence[str], order: Order) -> DataFrame:
    """One row per key: the first in ``order``. NULL keys form one group."""
    w = Window.partitionBy(*keys).orderBy(*sort_columns(order))
    return df.withColumn("__rn", F.row_number().over(w)).where(F.col("__rn") == 1).drop("__rn")


def join_back(df: DataFrame, per_key: DataFrame, keys: Sequence[str], how: str = "inner") -> DataFrame:
    """``df`` joined with ``per_key``, a table of one row per key; NULL keys match.

    A plain join would reuse the partitioning of the aggregation behind
    ``per_key``, and adaptive execution could not split a key that holds a
    large share of ``df``.  The NULL-safe comparison gives each side a shuffle
    of its own, which can be split.
    """
    renamed = {k: f"__key{i}" for i, k in enumerate(keys)}
    other = per_key.withColumnsRenamed(renamed)
    same = [F.col(k).eqNullSafe(F.col(r)) for k, r in renamed.items()]
    return df.join(other, same, how).drop(*renamed.values())


#: So many keys of a few dozen bytes are sent to every task; more are joined by a shuffle.
BROADCAST_KEYS = 1_000_000


def rows_of(df: DataFrame, keys: DataFrame, key: str) -> DataFrame:
    """Rows of ``df`` whose ``key`` is in ``keys``, a table with that column alone.

    The keys are counted first.  If they are few, they go to every task, and no
    row of ``df`` is shuffled.
    """
    keys = cut_lineage(keys.distinct())
    return df.join(F.broadcast(keys) if keys.count() <= BROADCAST_KEYS else keys, key, "left_semi").select(*df.columns)


def flag_first(df: DataFrame, keys: Sequence[str], order: Order, name: str) -> DataFrame:
    """All rows, plus boolean ``name`` that is true on each key's first row."""
    pos = position(order)
    firsts = df.groupBy(*keys).agg(F.min(pos).alias("__first"))
    return join_back(df, firsts, keys).withColumn(name, pos == F.col("__first")).drop("__first")


def sequence_number(df: DataFrame, keys: Sequence[str], order: Order, name: str = "seq") -> DataFrame:
    """1-based position of each row within its key in ``order``."""
    w = Window.partitionBy(*keys).orderBy(*sort_columns(order))
    return df.withColumn(name, F.row_number().over(w))


def previous_values(
    df: DataFrame, keys: Sequence[str], order: Order, columns: dict[str, str]
) -> DataFrame:
    """For each ``{new: source}`` pair, the source value of the previous row of
    the same key in ``order`` (NULL on the first row)."""
    w = Window.partitionBy(*keys).orderBy(*sort_columns(order))
    return df.withColumns({new: F.lag(src).over(w) for new, src in columns.items()})


def global_rank(df: DataFrame, order: Order, name: str = "rank", partitions: int | None = None) -> DataFrame:
    """Adds consecutive 1-based ranks in ``order`` across the whole table.

    The rows are range-partitioned on the order and materialized once, so the
    partition of every row is fixed.  Each partition numbers its own rows, and
    the offset of a partition is the row count of all partitions before it.
    Only the per-partition counts (one row per partition) are combined in a
    single place, so no task ever holds more than one range of the data.
    """
    spark = df.sparkSession
    n = partitions or int(spark.conf.get("spark.sql.shuffle.partitions"))
    cols = sort_columns(order)
    staged = cut_lineage(df.repartitionByRange(n, *cols).withColumn("__part", F.spark_partition_id()))
    counts = staged.groupBy("__part").agg(F.count(F.lit(1)).alias("__n"))
    # One row per partition, so this unpartitioned running sum is bounded by `n`.
    before = Window.orderBy("__part").rowsBetween(Window.unboundedPreceding, -1)
    offsets = counts.select("__part", F.coalesce(F.sum("__n").over(before), F.lit(0)).alias("__offset"))
    local = F.row_number().over(Window.partitionBy("__part").orderBy(*cols))
    return (
        staged.join(F.broadcast(offsets), "__part")
        .withColumn(name, F.col("__offset") + local)
        .drop("__part", "__offset")
    )


def _pieces(df: DataFrame, keys: Sequence[str], order: Order, partitions: int | None) -> DataFrame:
    """``df`` range-partitioned on keys then order, materialized, with the
    partition number in ``__part``.  A key with many rows spans several
    partitions, each holding a contiguous piece of the key's ordered rows."""
    spark = df.sparkSession
    n = partitions or int(spark.conf.get("spark.sql.shuffle.partitions"))
    cols = [F.asc_nulls_last(k) for k in keys] + sort_columns(order)
    return cut_lineage(df.repartitionByRange(n, *cols).withColumn("__part", F.spark_partition_id()))


def sequence_number_balanced(
    df: DataFrame, keys: Sequence[str], order: Order, name: str = "seq", partitions: int | None = None
) -> DataFrame:
    """Like :func:`sequence_number`, for keys of any size.

    Rows are numbered inside each (partition, key) piece, and each piece is
    offset by the row count of the key's pieces in earlier partitions.  Only
    the piece counts (one row per partition and key) are combined per key.
    """
    staged = _pieces(df, keys, order, partitions)
    piece = ["__part", *keys]
    local = F.row_number().over(Window.partitionBy(*piece).orderBy(*sort_columns(order)))
    counts = staged.groupBy(*piece).agg(F.count(F.lit(1)).alias("__n"))
    before = Window.partitionBy(*keys).orderBy("__part").rowsBetween(Window.unboundedPreceding, -1)
    offsets = counts.select(*piece, F.coalesce(F.sum("__n").over(before), F.lit(0)).alias("__offset"))
    numbered = staged.withColumn("__local", local).join(offsets, [c for c in piece], "inner")
    cols = [c for c in df.columns]
    return numbered.select(*cols, (F.col("__offset") + F.col("__local")).cast("int").alias(name))


def median_by_key(df: DataFrame, keys: Sequence[str], value: str, name: str = "median", partitions: int | None = None) -> DataFrame:
    """One row per key with the exact median of ``value``, for keys of any size.

    NULL values are ignored; an even count gives the mean of the middle two,
    and a key without values gives NULL.  Equal values of a key are counted
    first.  The counts are summed in value order inside each (partition, key)
    piece, so the middle of a key is found without holding its values together.
    """
    counts = df.groupBy(*keys, F.col(value).cast("double").alias("__value")).agg(F.count(value).alias("__n"))
    staged = _pieces(counts, keys, (("__value", "asc"),), partitions)
    piece = ["__part", *keys]
    of_key = Window.partitionBy(*keys)
    sizes = staged.groupBy(*piece).agg(F.sum("__n").alias("__size"))
    offsets = sizes.select(
        *piece,
        (F.sum("__size").over(of_key.orderBy("__part")) - F.col("__size")).alias("__before"),
        F.sum("__size").over(of_key).alias("__total"),
    )
    within = F.sum("__n").over(Window.partitionBy(*piece).orderBy("__value"))
    ranked = join_back(staged.withColumn("__within", within), offsets, piece)
    last = F.col("__before") + F.col("__within")
    first, total = last - F.col("__n") + 1, F.col("__total")
    in_middle = (F.col("__n") > 0) & (first <= F.floor(total / 2) + 1) & (last >= F.floor((total + 1) / 2))
    middle = F.when(in_middle, F.col("__value"))
    return ranked.groupBy(*keys).agg((F.min(middle) * 0.5 + F.max(middle) * 0.5).alias(name))


def previous_values_balanced(
    df: DataFrame,
    keys: Sequence[str],
    order: Order,
    columns: dict[str, str],
    partitions: int | None = None,
) -> DataFrame:
    """Like :func:`previous_values`, for keys of any size.

    Inside each (partition, key) piece the previous row is a plain ``lag``.
    The first row of a piece takes the values of the last row of the key's
    nearest earlier piece, found from one row per piece.
    """
    staged = _pieces(df, keys, order, partitions)
    piece = ["__part", *keys]
    w = Window.partitionBy(*piece).orderBy(*sort_columns(order))
    sources = sorted(set(columns.values()))
    lagged = staged.withColumns(
        {"__first": F.row_number().over(w) == 1, **{f"__lag_{s}": F.lag(s).over(w) for s in sources}}
    )
    pos = position(order)
    ends = staged.groupBy(*piece).agg(F.max_by(F.struct(*[F.col(s).alias(s) for s in sources]), pos).alias("__last"))
    earlier = Window.partitionBy(*keys).orderBy("__part")
    carried = ends.select(*piece, F.lag("__last").over(earlier).alias("__carry"))
    joined = lagged.join(carried, piece, "inner")
    values = {
        new: F.when(F.col("__first"), F.col(f"__carry.{src}")).otherwise(F.col(f"__lag_{src}"))
        for new, src in columns.items()
    }
    return joined.withColumns(values).select(*df.columns, *columns.keys())
