"""Every place of a secret counts, not only its first."""

from __future__ import annotations

from ledgerloom.llm.jobs import starts_of


def test_starts_of_all_places(spark):
    # Made-up values.
    rows = [("k$1.x", "ü k$1.x and k$1.x"), ("aa", "aaaa a"), ("b", "none")]
    df = spark.createDataFrame(rows, "secret string, text string")
    assert [r[0] for r in df.select(starts_of("secret", "text")).collect()] == [[3, 13], [1, 3], []]
