"""Report files hold exact values, and a later session can replace them."""

from __future__ import annotations

from lotshift.sources.sinks import save_report


def test_report_values_are_exact(spark):
    # Made-up values that rounding, trimming or line splitting would change.
    rows = [("  12 Main St  ", 0.12345678901234, 1e-12), ("two\nlines", 1e30, None), ('a "b", c', 12345678.5, 3.0)]
    for _ in range(2):
        name = save_report(spark.createDataFrame(rows, "address string, ratio double, area double"), "exact_report")
        got = sorted(tuple(r) for r in spark.table(name).collect())
    assert got == sorted([
        ("  12 Main St  ", "0.12345678901234", "0.000000000001"), ("two\nlines", "1" + "0" * 30, None), ('a "b", c', "12345678.5", "3")])
    spark.sql(f"DROP TABLE {name}")  # the folder stays, as after the end of a session
    save_report(spark.createDataFrame(rows[:1], "address string, ratio double, area double"), "exact_report")
    assert spark.table(name).count() == 1
