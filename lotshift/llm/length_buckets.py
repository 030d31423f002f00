"""Pack sequences into batches of similar length with as little padding as possible."""

from __future__ import annotations

import numpy as np
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from lotshift.llm.workspace import Workspace

BUCKETS = 12
TOKEN_BUDGET = 32_768
EXACT_BITS = 12
BARS_BITS = 9
SHARD = 128


def optimal_boundaries(lengths: np.ndarray, counts: np.ndarray, buckets: int) -> list[int]:
    """Upper ends of at most ``buckets`` length ranges with the least padding in all.

    Dynamic programming over the histogram: the best cut of the first j lengths
    into k ranges extends the best cut of fewer lengths into k - 1.
    """
    order = np.argsort(lengths)
    lengths, counts = np.asarray(lengths, float)[order], np.asarray(counts, float)[order]
    rows, n = np.concatenate([[0], np.cumsum(counts)]), len(lengths)
    best, cuts = np.concatenate([[0.0], np.full(n, np.inf)]), []
    for _ in range(min(buckets, n)):
        ahead, cut = np.full(n + 1, np.inf), np.zeros(n + 1, int)
        for j in range(1, n + 1):  # the last range ends at length j; its rows all take that length
            padded = best[:j] + lengths[j - 1] * (rows[j] - rows[:j])
            cut[j] = padded.argmin()
            ahead[j] = padded[cut[j]]
        best = ahead
        cuts.append(cut)
    ends, j = [], n
    for cut in reversed(cuts):
        ends.append(int(lengths[j - 1]))
        j = cut[j]
    return ends[::-1]


def pack_by_length(
    documents: DataFrame, length: Column, id_column: str = "doc_id", buckets: int = BUCKETS, token_budget: int = TOKEN_BUDGET
) -> DataFrame:
    """A batch for every sequence; batches hold sequences of one length bucket.

    ``length`` is the number of tokens of a row; NULL counts as 0.  Returns one
    row per input row: the id, ``n_tokens``, ``bucket`` (from 0), ``padded_length``
    (what the bucket pads to), ``batch`` (numbered in each bucket) and ``place``
    in the batch.  A batch has as many sequences as fit into ``token_budget`` when
    padded, one at least; only the last of each bucket may have fewer.  The
    histogram goes to the driver: lengths below 4096 have a bar each, and each
    doubling of the length beyond adds at most 512 bars, however long the longest
    row is.  Repeated rows each take a place.
    """
    space = Workspace(documents.sparkSession)
    rows = space.save("lengths", documents.select(F.col(id_column).alias("id"), F.coalesce(length.cast("long"), F.lit(0)).alias("n_tokens")))
    padded = F.greatest("n_tokens", F.lit(1))
    bits = F.length(F.bin(padded))
    step = F.when(bits <= EXACT_BITS, 1).otherwise(F.pow(F.lit(2), bits - 1 - BARS_BITS))
    histogram = rows.groupBy(bits.alias("bits"), F.floor(padded / step).alias("bar")).agg(F.max(padded), F.count("*")).collect()
    lengths, counts = np.array([r[2] for r in histogram] or [1]), np.array([r[3] for r in histogram] or [0])
    ends = optimal_boundaries(lengths, counts, buckets)
    members = [int(counts[(lengths > low) & (lengths <= high)].sum()) for low, high in zip([0, *ends], ends)]

    of_bucket = lambda values: F.element_at(F.array(*(F.lit(v) for v in values)), F.col("bucket") + 1)
    rows = rows.withColumn("bucket", F.size(F.filter(F.array(*map(F.lit, ends)), lambda end: end < F.col("n_tokens"))))
    rows = rows.withColumn("shard", F.pmod(F.xxhash64("id", "n_tokens"), of_bucket([max(1, -(-m // SHARD)) for m in members])))
    numbered = rows.withColumn("nth", F.row_number().over(Window.partitionBy("bucket", "shard").orderBy("id")) - 1)

    # Rows before each shard: running sums within blocks of shards, and over blocks.
    block = F.floor(F.col("shard") / 1024)
    shards = rows.groupBy("bucket", "shard").agg(F.count("*").alias("n")).withColumn("block", block)
    within = shards.withColumn("before", F.sum("n").over(Window.partitionBy("bucket", "block").orderBy("shard")) - F.col("n"))
    blocks = shards.groupBy("bucket", "block").agg(F.sum("n").alias("n"))
    earlier = blocks.select("bucket", "block", (F.sum("n").over(Window.partitionBy("bucket").orderBy("block")) - F.col("n")).alias("earlier"))
    starts = space.save("starts", within.join(earlier, ["bucket", "block"]).select("bucket", "shard", (F.col("before") + F.col("earlier")).alias("start")))

    number, size = F.col("start") + F.col("nth"), of_bucket([max(1, token_budget // end) for end in ends])
    return numbered.join(starts, ["bucket", "shard"]).select(
        F.col("id").alias(id_column), "n_tokens", "bucket", of_bucket(ends).cast("long").alias("padded_length"),
        F.floor(number / size).alias("batch"), (number % size).alias("place"))
