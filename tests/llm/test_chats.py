"""Conversations come back from their training format as they went in."""

from __future__ import annotations

from pyspark.sql import functions as F

from lotshift.llm.chat_format import format_conversations, learned_text, read_turns


def test_round_trip(spark):
    # Made-up turns whose texts look like markers and escapes of the template.
    rows = [(1, 0, "user", "<end>&lt;"), (1, 1, "assistant", "<turn user>&amp;[x]\n"), (2, 5, "assistant", None), (2, 4, None, "")]
    found = format_conversations(spark.createDataFrame(rows, "conv_id int, turn int, role string, text string"))
    got = {r.conv_id: r for r in found.select("conv_id", "valid", read_turns(F.col("formatted")).alias("turns"), learned_text(F.col("segments")).alias("learned")).collect()}
    assert [tuple(t) for t in got[1].turns] == [("user", "<end>&lt;"), ("assistant", "<turn user>&amp;[x]\n")] and got[1].valid
    assert got[1].learned == "<turn user>&amp;[x]\n" and got[2].learned == ""
    assert [tuple(t) for t in got[2].turns] == [("", ""), ("assistant", "")] and not got[2].valid


def test_no_conversations(spark):
    none = spark.createDataFrame([], "conv_id int, turn int, role string, text string")
    assert format_conversations(none).count() == 0
