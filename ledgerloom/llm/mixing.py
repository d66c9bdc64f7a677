"""Mix document sources to target weights by entropy balancing.

Everything is a DataFrame expression.  A document's rate depends only on its
source's few fitted numbers, its own size and a hash of its key, so applying
a mixture joins one small row per source and never joins documents to each
other.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ledgerloom.llm.saved import saved

WORD = r"[^\x20\x09-\x0D]+"
MOST = 2.0  # no document is taken more often than this
TOLERANCE = 1e-3  # of the target, before rounding; rounding then makes up the rest
NEWTON_STEPS = 60
BINS, PASSES = 256, 3
NEAR, ROUNDS = 1e-3, 6  # how far from its target a source may stay, and how often that is mended


def word_count(text: Column) -> Column:
    """Words between ASCII white space; zero for null."""
    return F.coalesce(F.regexp_count(text, F.lit(WORD)), F.lit(0)).cast("long")


def source_targets(sizes: DataFrame, weights: Sequence[float], share: float) -> DataFrame:
    """``source_size`` and ``target`` of every source, from its documents' ``size`` and ``n``.

    Sources in code-point order, null last, take the weights in turn and
    share ``share`` times all words.  A target stops at ``MOST`` times its
    source's size and the excess goes to the others by weight.  In order of
    size per weight the sources that stop come first, so the common level of
    the rest follows from running sums.
    """
    turn = F.pmod(F.row_number().over(Window.orderBy(F.col("source").asc_nulls_last())) - 1, F.lit(len(weights)))
    weighted = (
        sizes.groupBy("source")
        .agg(F.sum(F.col("size") * F.col("n")).alias("source_size"), F.sum("n").alias("rows"))
        .withColumn("weight", F.get(F.array(*[F.lit(float(w)) for w in weights]), turn))
        .withColumn("most", F.col("source_size") * MOST)
    )
    everything = Window.partitionBy()
    fills = Window.orderBy(F.col("most") / F.col("weight"), F.col("source"))
    stopped = fills.rowsBetween(Window.unboundedPreceding, -1)
    running = fills.rowsBetween(Window.currentRow, Window.unboundedFollowing)
    levelled = weighted.withColumn(
        "level",
        (F.sum("source_size").over(everything) * share - F.coalesce(F.sum("most").over(stopped), F.lit(0.0)))
        / F.sum("weight").over(running),
    ).withColumn("holds", F.when(F.col("level") * F.col("weight") <= F.col("most"), F.col("most") / F.col("weight")))
    level = F.min_by("level", "holds").over(everything)
    return levelled.withColumn("target", F.least(F.coalesce(level * F.col("weight"), F.col("most")), F.col("most"))).select(
        "source", "source_size", "target", F.greatest(F.col("source_size") / F.col("rows"), F.lit(1.0)).alias("scale")
    )


def rate(size: Column, tilt: Column, scale: Column) -> Column:
    """The exponentially tilted rate of a document; an endless tilt gives ``MOST``."""
    return F.when(tilt.isNull(), F.lit(MOST)).otherwise(F.least(F.exp(F.least(tilt * size / scale, F.lit(50.0))), F.lit(MOST)))


def tilts(sizes: DataFrame, targets: DataFrame) -> DataFrame:
    """Add each source's ``tilt``, the solution of the convex dual, by Newton's method.

    Among all rates between zero and ``MOST`` whose words add up to the
    target, the tilted ones stay closest (in relative entropy) to taking
    every document once.  One pass over the (source, size) counts gives the
    slope and the gap of every source at once; a step that leaves the bracket
    known so far halves it instead.  Sources at their limit have a null tilt.
    """
    state = targets.withColumn("full", F.col("target") >= F.col("source_size") * MOST).select(
        "*", F.when(~F.col("full"), F.lit(0.0)).alias("tilt"), F.lit(None).cast("double").alias("low"), F.lit(None).cast("double").alias("high")
    )
    state = saved(state, "mix-tilts")
    counts = sizes.withColumnRenamed("source", "of")
    words = F.col("size") * F.col("n")
    now = rate(F.col("size"), F.col("tilt"), F.col("scale"))
    for _ in range(NEWTON_STEPS):
        slope = F.when(now < MOST, words * F.col("size") / F.col("scale") * now).otherwise(0.0)
        sums = (
            counts.join(state.select("source", "tilt", "scale"), F.col("of").eqNullSafe(F.col("source")))
            .groupBy("of")
            .agg(F.sum(words * now).alias("sum"), F.sum(slope).alias("slope"))
        )
        gap = F.col("sum") - F.col("target")
        low = F.when(gap < 0, F.col("tilt")).otherwise(F.col("low"))
        high = F.when(gap > 0, F.col("tilt")).otherwise(F.col("high"))
        measured = state.join(sums, F.col("source").eqNullSafe(F.col("of"))).select(
            "source", "source_size", "target", "scale", "full", "tilt", low.alias("low"), high.alias("high"),
            (F.col("tilt") - gap / F.col("slope")).alias("newton"),
            (~F.col("full") & (F.abs(gap) > F.col("target") * TOLERANCE)).alias("open"),
        )
        fits = (F.col("low").isNull() | (F.col("newton") > F.col("low"))) & (F.col("high").isNull() | (F.col("newton") < F.col("high")))
        step = F.coalesce(
            F.when(fits & (F.abs(F.col("newton") - F.col("tilt")) <= 2 + F.abs(F.col("tilt"))), F.col("newton")),
            (F.col("low") + F.col("high")) / 2,
            F.when(F.col("high").isNull(), F.col("tilt") * 2 + 1).otherwise(F.col("tilt") * 2 - 1),
        )
        state = saved(measured.withColumn("tilt", F.when(F.col("open"), step).otherwise(F.col("tilt"))).drop("newton"), "mix-tilts")
        if not state.filter("open").limit(1).count():
            break
    return state.select("source", "source_size", "target", "scale", "tilt")


def margin(key: Column, size: Column, tilted: Column, seed: int) -> Column:
    """How far a document is from one more copy; below the source's cut it gets it.

    At a cut of zero the chance of the copy is the fraction of the rate.  The
    size as a factor lets short documents move first when the cut moves.
    """
    draw = F.shiftrightunsigned(F.xxhash64(F.lit(seed), key), 11) / F.lit(float(1 << 53))
    return F.when(tilted < MOST, (draw - (tilted - F.floor(tilted))) * size)


def cuts(documents: DataFrame, fitted: DataFrame, seed: int) -> DataFrame:
    """Add each source's ``cut``, at which its rounded copies come closest to the target.

    The cut is a weighted quantile of the margins, found by narrowing one
    histogram per source ``PASSES`` times.
    """
    rated = documents.select(F.col("source").alias("of"), F.col("key"), "size").join(fitted, F.col("of").eqNullSafe(F.col("source")))
    tilted = rate(F.col("size"), F.col("tilt"), F.col("scale"))
    margins = saved(
        rated.select("of", "size", (F.floor(tilted) * F.col("size")).alias("whole"), margin(F.col("key"), F.col("size"), tilted, seed).alias("margin")),
        "mix-margins",
    )
    bounds = margins.groupBy("of").agg(
        F.sum("whole").alias("whole"), F.min("margin").alias("low"), (F.max("margin") + 1).alias("high")
    )
    state = fitted.join(bounds, F.col("source").eqNullSafe(F.col("of"))).select(
        *fitted.columns, (F.col("target") - F.col("whole")).alias("need"), "low", "high", F.lit(0.0).alias("inside")
    )
    for _ in range(PASSES):
        state = saved(state, "mix-cuts")
        width = (F.col("high") - F.col("low")) / BINS
        bins = (
            margins.select("of", "size", "margin")
            .join(state.select("source", "low", "high"), F.col("of").eqNullSafe(F.col("source")))
            .filter("margin >= low and margin < high")
            .groupBy("of", F.floor((F.col("margin") - F.col("low")) / width).alias("bin"))
            .agg(F.sum("size").alias("words"))
        )
        order = Window.partitionBy("of").orderBy("bin")
        reached = bins.withColumn("sum", F.sum("words").over(order)).join(
            state.select("source", "need"), F.col("of").eqNullSafe(F.col("source"))
        )
        last = reached.groupBy("of").agg(
            F.coalesce(F.min(F.when(F.col("sum") >= F.col("need"), F.struct("bin", "sum", "words"))), F.max(F.struct("bin", "sum", "words"))).alias("at")
        )
        state = state.join(last, F.col("source").eqNullSafe(F.col("of")), "left").select(
            *fitted.columns,
            F.coalesce(F.col("need") - (F.col("at.sum") - F.col("at.words")), F.col("need")).alias("need"),
            F.coalesce(F.col("low") + width * F.col("at.bin"), F.col("low")).alias("low"),
            F.coalesce(F.col("low") + width * (F.col("at.bin") + 1), F.col("high")).alias("high"),
            F.coalesce(F.col("at.words"), F.lit(0)).cast("double").alias("inside"),
        )
    nearest = F.when(F.col("need") * 2 >= F.col("inside"), F.col("high")).otherwise(F.col("low"))
    return saved(state.select(*fitted.columns, nearest.alias("cut")), "mix-cuts")


def cut_copies(key: Column, size: Column, seed: int) -> Column:
    """Copies of a document by its source's tilt and cut alone."""
    tilted = rate(size, F.col("tilt"), F.col("scale"))
    one_more = F.coalesce(margin(key, size, tilted, seed) < F.col("cut"), F.lit(False))
    return F.when(size > 0, F.floor(tilted) + one_more.cast("int")).otherwise(1).cast("int")


def times(keys: str, key: Column) -> Column:
    """How often a list of keys holds ``key``."""
    return F.size(F.filter(keys, lambda one: one.eqNullSafe(key)))


def settled(documents: DataFrame, fitted: DataFrame, seed: int) -> DataFrame:
    """Add ``more`` and ``fewer`` to each source: keys of documents to take once more or once less.

    At the cut a single long document can leave a small source far from its
    target.  Each round changes at most two documents of every source that is
    still ``NEAR`` off: one more copy of one and one less of another, chosen
    so that the rest is least.  With sizes in order, the best partner of a
    document stands next to it.
    """
    keys = f"array<{dict(documents.dtypes)['key']}>"
    copies = cut_copies(F.col("key"), F.col("size"), seed)
    placed = documents.withColumnRenamed("source", "of").join(fitted, F.col("of").eqNullSafe(F.col("source")))
    taken = placed.groupBy("of").agg(F.sum(copies * F.col("size")).alias("taken"))
    state = saved(
        fitted.join(taken, F.col("source").eqNullSafe(F.col("of"))).select(
            *fitted.columns, (F.col("target") - F.col("taken")).alias("gap"), F.array().cast(keys).alias("more"), F.array().cast(keys).alias("fewer")
        ),
        "mix-settled",
    )
    off = F.abs("gap") > F.col("target") * NEAR
    small = state.filter(off).select("source")
    if not small.limit(1).count():
        return state.drop("gap")
    units = saved(
        placed.join(small.withColumnRenamed("source", "open"), F.col("of").eqNullSafe(F.col("open")), "left_semi")
        .filter("size > 0")
        .groupBy("of", "key", copies.alias("copies"))
        .agg(F.sum("size").alias("words")),
        "mix-units",
    )
    for _ in range(ROUNDS):
        now = units.join(state.filter(off).select("source", "gap", "more", "fewer"), F.col("of").eqNullSafe(F.col("source"))).withColumn(
            "copies", F.col("copies") + times("more", F.col("key")) - times("fewer", F.col("key"))
        )
        unit = F.struct("words", "key")
        none = state.filter(off).select(F.col("source").alias("of"), "gap", F.explode(F.array(F.lit(True), F.lit(False))).alias("adds"), F.lit(None).cast(dict(now.select(unit.alias("u")).dtypes)["u"]).alias("unit"))
        adding = now.filter(F.col("copies") < MOST).select("of", "gap", F.lit(True).alias("adds"), unit.alias("unit"))
        taking = now.filter("copies > 0").select("of", "gap", F.lit(False).alias("adds"), unit.alias("unit"))
        words = F.coalesce("unit.words", F.lit(0))
        choices = adding.union(taking).union(none).withColumn("at", F.when(F.col("adds"), words).otherwise(words + F.col("gap")))
        order = Window.partitionBy("of").orderBy("at", "adds", "unit")
        one = F.when(~F.col("adds"), F.struct("at", "unit"))
        below = F.last(one, True).over(order.rowsBetween(Window.unboundedPreceding, 0))
        above = F.first(one, True).over(order.rowsBetween(0, Window.unboundedFollowing))
        beside = choices.withColumns({"below": below, "above": above}).filter("adds")
        pairs = beside.withColumn("less", F.explode(F.array("below", "above"))).filter("less is not null")
        rest = F.col("less.at") - F.col("at")
        best = pairs.groupBy("of").agg(F.min(F.struct(F.abs(rest).alias("off"), rest.alias("rest"), F.col("unit").alias("more"), F.col("less.unit").alias("less"))).alias("best"))
        listed = lambda column, unit: F.when(F.col(unit).isNotNull(), F.concat(column, F.array(f"{unit}.key"))).otherwise(F.col(column))
        better = F.coalesce(F.col("best.off") < F.abs("gap"), F.lit(False))
        moved = state.join(best, F.col("source").eqNullSafe(F.col("of")), "left").select(
            *fitted.columns,
            F.when(better, F.col("best.rest")).otherwise(F.col("gap")).alias("gap"),
            F.when(better, listed("more", "best.more")).otherwise(F.col("more")).alias("more"),
            F.when(better, listed("fewer", "best.less")).otherwise(F.col("fewer")).alias("fewer"),
            better.alias("moved"),
        )
        state = saved(moved, "mix-settled")
        if not state.filter(off & F.col("moved")).limit(1).count():
            break
        state = state.drop("moved")
    return state.select(*fitted.columns, "more", "fewer")


def fit_mixture(documents: DataFrame, weights: Sequence[float] = (5, 2, 1), share: float = 1.5, seed: int = 11) -> DataFrame:
    """One row per source with everything ``copies`` needs.

    ``documents`` has ``key``, ``source`` and ``size`` (words) and is read
    several times, so pass a saved table.  ``share`` must lie below ``MOST``.
    """
    sizes = saved(documents.groupBy("source", "size").agg(F.count(F.lit(1)).alias("n")), "mix-sizes")
    targets = saved(source_targets(sizes, weights, share), "mix-targets")
    return settled(documents, cuts(documents, tilts(sizes, targets), seed), seed)


def with_copies(rows: DataFrame, fitted: DataFrame, source: str, key: str, size: Column, seed: int = 11) -> DataFrame:
    """Add ``copies``, ``source_size`` and ``target`` to ``rows``, replacing such columns.

    Copies are whole numbers from 0 to ``MOST``; a document without words is
    taken once.  The same key, source and size always give the same copies.
    """
    keep = [c for c in rows.columns if c not in ("copies", "source_size", "target")]
    sized = rows.select(F.struct(*keep).alias("row"), F.col(source).alias("of"), F.col(key).alias("key"), size.alias("size"))
    copies = cut_copies(F.col("key"), F.col("size"), seed) + times("more", F.col("key")) - times("fewer", F.col("key"))
    return sized.join(fitted, F.col("of").eqNullSafe(F.col("source"))).select("row.*", copies.alias("copies"), "source_size", "target")
