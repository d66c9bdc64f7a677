"""Out-of-place distances against a plain count of all n-grams."""

from __future__ import annotations

from collections import Counter

import numpy as np
import pytest

from ledgerloom.llm import language
from ledgerloom.llm.buffers import mixed

TEXTS = ["The cat sat on the mat", "", "a", " 12 -- ", "Ünder Österreich, ß!", "漢字 かな 漢字", "x\U00010400y a\tb\nthe THE", "the" * 50, "Привет, мир"]


def packed(texts):
    raw = [t.encode() for t in texts]
    return np.frombuffer(b"".join(raw), np.uint8), np.concatenate(([0], np.cumsum([len(r) for r in raw]))).astype(np.int64)


def ranks(text: str) -> dict[int, int]:
    """Rank of every run of 1 to 3 letters, where anything between words is one blank."""
    folded = "".join(c.lower()[0] if c.isalpha() else " " for c in text)
    line = f" {' '.join(folded.split())} "
    runs = [line[i : i + n] for n in (1, 2, 3) for i in range(len(line) - n + 1) if line[i : i + n].strip() and (n < 3 or line[i + 1] != " ")]
    # A letter counts once more where it ends a word.
    codes = Counter(sum(ord(c) << 21 * i for i, c in enumerate(run.replace(" ", "\0"))) | (len(run) == 3) << 63 for run in runs)
    tie = {code: int(mixed(np.array([code], np.uint64))[0]) for code in codes}
    return {code: n for n, code in enumerate(sorted(codes, key=lambda c: (-codes[c], tie[c])))}


@pytest.mark.parametrize("size", [400, 7])
def test_distances_equal_a_plain_count(size):
    learnt = {"en": "the cat on the mat sat there", "de": "Österreich und Über ß"}
    found = {lang: {g: r for g, r in ranks(text).items() if r < size} for lang, text in learnt.items()}
    known = np.array(sorted({g for p in found.values() for g in p}), np.uint64)
    table = np.array([[p.get(int(g), -1) for g in known] for p in found.values()], np.int32)
    best, score = language.nearest(language.Profiles(list(found), known, table), *packed(TEXTS), size)
    for i, text in enumerate(TEXTS):
        own = {g: r for g, r in ranks(text).items() if r < size}
        apart = [sum(min(abs(r - p[g]), size) if g in p else size for g, r in own.items()) for p in found.values()]
        assert best[i] == (np.argmin(apart) if own else -1), text
        assert score[i] == pytest.approx(1 - min(apart) / (len(own) * size) if own else 0), text


def test_only_texts_without_letters_have_no_language(spark):
    labelled = spark.createDataFrame([(i, "the cat sat on the mat", "en") for i in range(5)], "doc_id bigint, text string, lang string")
    texts = spark.createDataFrame([(i, t) for i, t in enumerate([*TEXTS, None])], "doc_id bigint, text string")
    out = language.identify(texts, language.learn_profiles(labelled)).orderBy("doc_id").collect()
    assert [r.lang_pred == "und" for r in out] == [not any(c.isalpha() for c in t or "") for t in [*TEXTS, None]]
