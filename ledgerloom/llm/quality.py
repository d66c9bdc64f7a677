"""Text statistics and a short-circuit cascade of quality rules."""

from __future__ import annotations

import time
from collections.abc import Iterator, Mapping

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ledgerloom.llm.buffers import Stretches, covered, mixed, parts, words
from ledgerloom.llm.passages import in_row
from ledgerloom.llm.saved import saved

SYMBOLS = b"#*$%&|<>"
REPEAT_WINDOW = 5
SAMPLE = 2000  # documents on which rules are timed
STATISTICS = ("n_words", "word_chars", "n_symbols", "n_lines", "n_dup_lines", "n_repeat_words")

# What web-text cleaning usually rejects.  The bounds are wide: a rule names
# text that is plainly not prose, and leaves the rest alone.
PROSE_RULES: dict[str, Column | str] = {
    "symbols": "10 * n_symbols > 3 * n_words",
    "repeated_lines": "10 * n_dup_lines > 3 * n_lines",
    "word_length": "word_chars < 2 * n_words or word_chars > 20 * n_words",
    "few_letters": r"2 * length(regexp_replace(text, '\\P{L}+', '')) < word_chars",
    "bullets": r"10 * regexp_count(text, '(?m)^[ \\t]*[-*•‣]') > 9 * n_lines",
    "cut_lines": r"10 * regexp_count(text, '(?m)(\\.\\.\\.|…)[ \\t]*$') > 5 * n_lines",
}


def with_statistics(docs: DataFrame, text: str = "text") -> DataFrame:
    """Add the long columns ``STATISTICS`` to ``docs``, replacing such columns.

    Words stand between ASCII white space.  ``word_chars`` counts code points
    in words, ``n_symbols`` characters of ``SYMBOLS``, ``n_lines`` lines that
    hold a word, ``n_dup_lines`` those equal to an earlier line, and
    ``n_repeat_words`` words in a run of ``REPEAT_WINDOW`` words that the text
    holds twice or more, the first included.  All are zero for a null text.
    """
    keep = [c for c in docs.columns if c not in STATISTICS]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in parts(batch.column(1)):
                found = words(part)
                runs = mixed(Stretches(found.hashes(part.data)).windows(REPEAT_WINDOW))
                row = np.searchsorted(found.first, np.arange(len(runs)), "right") - 1
                inside = np.flatnonzero(found.first[row + 1] - np.arange(len(runs)) >= REPEAT_WINDOW)
                keys = in_row(runs[inside], row[inside])
                order = np.argsort(keys)
                same = np.diff(keys[order]) == 0
                again = np.zeros(len(keys), bool)
                again[order[1:][same]] = again[order[:-1][same]] = True
                repeats = covered(inside[again], REPEAT_WINDOW, len(found.starts))
                columns = [np.diff(found.first), *lines_and_characters([part.text(i) for i in range(part.rows)])]
                columns.append(np.diff(np.concatenate(([0], np.cumsum(repeats)))[found.first]))
                yield pa.RecordBatch.from_arrays(
                    [batch.column(0).slice(part.first, part.rows), *(pa.array(c, pa.int64()) for c in columns)], ["row", *STATISTICS]
                )

    narrow = docs.select(F.struct(*keep).alias("row"), F.coalesce(F.col(text), F.lit("")).cast("binary").alias("text"))
    schema = narrow.select("row").schema
    for name in STATISTICS:
        schema = schema.add(name, "long")
    return narrow.mapInArrow(run, schema).select("row.*", *STATISTICS)


def lines_and_characters(texts: list[bytes]) -> np.ndarray:
    """``word_chars``, ``n_symbols``, ``n_lines`` and ``n_dup_lines`` of each text."""
    later_bytes = bytes(range(0x80, 0xC0))
    out = np.zeros((4, len(texts)), np.int64)
    for i, text in enumerate(texts):
        lines = [line for line in text.split(b"\n") if line.strip()]
        out[:, i] = (
            len(text.translate(None, later_bytes + b" \t\n\r\v\f")),
            len(text) - len(text.translate(None, SYMBOLS)),
            len(lines),
            len(lines) - len(set(lines)),
        )
    return out


def sampled(docs: DataFrame, sample: int = SAMPLE, key: str = "doc_id") -> DataFrame:
    """About ``sample`` documents, chosen by a hash of their key."""
    draw = F.shiftrightunsigned(F.xxhash64(F.lit(5), F.col(key)), 11) / F.lit(float(1 << 53))
    return docs.filter(draw * docs.count() < sample)


def measured_order(sample: DataFrame, rules: Mapping[str, Column | str]) -> list[str]:
    """Rule names by documents rejected per second on a sample, best first.

    Each rule runs alone over the saved sample.  Rules that reject nothing
    there come last, cheapest first.
    """
    some = saved(sample, "quality-sample")
    some.filter(F.lit(True)).count()  # so that the first rule doesn't pay for opening the files
    order = []
    for name, rule in rules.items():
        began = time.perf_counter()
        rejected = some.filter(as_column(rule)).count()
        cost = time.perf_counter() - began
        order.append((-rejected / cost, cost, name))
    return [name for *_, name in sorted(order)]


def as_column(rule: Column | str) -> Column:
    return F.coalesce(F.expr(rule) if isinstance(rule, str) else rule, F.lit(False))


def passes(rules: Mapping[str, Column | str], order: list[str], rejected: Column) -> Column:
    """False where ``rejected`` or any rule holds; later rules run only on what is left.

    A rule that gives null doesn't reject.  The order changes the cost, never
    the verdict.
    """
    verdict = F.when(rejected, False)
    for name in order:
        verdict = verdict.when(as_column(rules[name]), False)
    return verdict.otherwise(True)
