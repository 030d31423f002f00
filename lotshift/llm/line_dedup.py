"""Delete runs of lines that an earlier text, or the same text, holds already.

Lines are compared by hash.  A window is the shortest run of lines from a line
on, or up to a line, that has 25 words.  Winnowing selects the line with the
smallest hash of every window.  Two texts that share a run of 25 words or more
share a window, and so a selected line, which makes selected lines sure
fingerprints of all such runs.  Most of them stand at one place only and end the
search there.  Places that share a fingerprint are compared by what surrounds it,
window by window, so that a match grows in both directions as far as the texts
agree, with whichever earlier text that is.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from lotshift.llm.workspace import Workspace
from lotshift.operators.ordering import join_back

GRAM_WORDS = 25


def remove_repeated_lines(
    documents: DataFrame, id_column: str = "doc_id", text_column: str = "text", gram_words: int = GRAM_WORDS
) -> DataFrame:
    """``documents`` without later copies of repeated runs of lines, with ``n_removed_lines`` and ``repeats_itself``.

    The first occurrence, by id and then by place in the text, stays.  Runs of
    ``gram_words`` or more are found always, shorter ones never.  Blank lines
    inside a deleted run go with it; a text without repeats stays as it is, byte
    by byte, and one of ``gram_words`` or more that is a copy becomes empty.
    NULL texts stay NULL.  Rows that agree in id and text count as one document
    and change alike.  A NULL id counts as the smallest.  ``repeats_itself`` tells
    that some of the removed lines stood in the same text first.  Columns of these
    two names are replaced; all others are kept.
    """
    space = Workspace(documents.sparkSession)
    rows = documents.drop("n_removed_lines", "repeats_itself")
    rows_columns = rows.columns
    rows = rows.select(F.struct("*").alias("row"), F.col(id_column).alias("id"), F.xxhash64(text_column).alias("version"), F.split(text_column, "\n").alias("lines"))

    document = ["id", "version"]
    lines = (
        rows.select(*document, F.posexplode("lines").alias("number", "line"))
        .select(*document, "number", F.xxhash64("line").alias("line"), F.regexp_count("line", F.lit(r"\S+")).alias("words"))
        .where("words > 0").repartition(*document)
        .groupBy(*document, "number").agg(F.first("line").alias("line"), F.first("words").alias("words"))
    )
    so_far = Window.partitionBy(*document).orderBy("number")
    lines = lines.select(*document, "line", "words", F.row_number().over(so_far).alias("nth"), F.sum("words").over(so_far).alias("end"))
    lines = lines.withColumn("start", F.col("end") - F.col("words"))
    near = lambda by, low, high: F.collect_list("line").over(Window.partitionBy(*document).orderBy(by).rangeBetween(low, high))
    lines = lines.select(
        *document, "nth", "words", "end", near("start", 0, gram_words - 1).alias("on"), near("end", 1 - gram_words, 0).alias("up_to"),
        (F.max("end").over(Window.partitionBy(*document)) - F.col("start")).alias("left"))
    window = lambda run, first: F.struct(
        F.array_min(run).alias("fingerprint"), (first + F.array_position(run, F.array_min(run)) - 1).alias("at"),
        F.xxhash64(run).alias("around"), first.alias("nth"), F.size(run).alias("size"))
    windows = F.array(
        F.when(F.col("left") >= gram_words, window("on", F.col("nth").cast("long"))),
        # A line that is a window by itself is there already.
        F.when((F.col("end") >= gram_words) & (F.col("words") < gram_words), window("up_to", (F.col("nth") - F.size("up_to") + 1).cast("long"))))
    windows = space.save("windows", lines.select(*document, F.explode(F.array_compact(windows)).alias("window")).select(*document, "window.*"))

    place = lambda at: F.struct(*document, at)
    shared = windows.groupBy("fingerprint").agg(F.min(place("at")).alias("first"), F.max(place("at")).alias("last")).where("first != last")
    meeting = space.save("meeting", join_back(windows, shared.select("fingerprint"), ["fingerprint"], "left_semi"))
    # The same surroundings at several places: all but the first are repeats.  A window of both kinds stands twice at its place.
    firsts = meeting.groupBy("around").agg(F.min(place("nth")).alias("first"), F.max(place("nth")).alias("last")).where("first != last")
    matches = join_back(meeting, firsts.drop("last"), ["around"]).where(~place("nth").eqNullSafe(F.col("first")))
    matches = matches.select(
        *document, "nth", (F.col("nth") + F.col("size") - 1).alias("last"), F.struct(*document).eqNullSafe(F.struct("first.id", "first.version")).alias("own"))

    # Matches that touch or overlap are one run.
    before = Window.partitionBy(*document).orderBy("nth", "last")
    reached = F.max("last").over(before.rowsBetween(Window.unboundedPreceding, -1))
    runs = matches.withColumn("begins", F.coalesce(F.col("nth") > reached + 1, F.lit(True)).cast("int"))
    runs = runs.withColumn("run", F.sum("begins").over(before.rowsBetween(Window.unboundedPreceding, 0)))
    runs = runs.groupBy(*document, "run").agg(F.min("nth").alias("first"), F.max("last").alias("last"), F.bool_or("own").alias("own"))
    repeated = runs.groupBy(*document).agg(F.collect_list(F.struct("first", "last")).alias("runs"), F.bool_or("own").alias("own"))
    # This table grows with the documents, so it is merged with them and never sent whole to every executor.
    repeated = space.save("repeated", repeated).withColumnsRenamed({"id": "own_id", "version": "own_version"}).hint("merge")

    found = rows.join(repeated, F.col("id").eqNullSafe(F.col("own_id")) & (F.col("version") == F.col("own_version")), "left")
    numbers = F.sequence(F.lit(0), F.size("lines") - 1)
    filled = F.filter(numbers, lambda k: F.get("lines", k).rlike(r"\S"))
    found = found.withColumn("filled", F.when(F.col("runs").isNotNull(), filled))
    gone = F.flatten(F.transform("runs", lambda r: F.sequence(F.get("filled", r.first.cast("int") - 1), F.get("filled", r.last.cast("int") - 1))))
    found = found.withColumn("kept", F.when(F.col("runs").isNotNull(), F.array_except(numbers, gone)))
    text = F.when(F.col("kept").isNull(), F.col(f"row.{text_column}")).otherwise(F.array_join(F.transform("kept", lambda k: F.get("lines", k)), "\n"))
    removed = F.when(F.col("kept").isNull(), 0).otherwise(F.size("lines") - F.size("kept")).cast("long")
    columns = [text.alias(c) if c == text_column else F.col("row")[c].alias(c) for c in rows_columns]
    return found.select(*columns, removed.alias("n_removed_lines"), F.coalesce("own", F.lit(False)).alias("repeats_itself"))
