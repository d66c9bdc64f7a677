"""Allow and block lists of URL prefixes, applied by a sort-merge range join.

A rule names a host and the start of a path, and also fits every subdomain.
Host names are reversed ("com.example.www"), so that a rule's prefix is an
interval of sorted keys, and intervals of two rules are nested or apart.  One
sweep over the sorted rules and URLs keeps the stack of rules that are open;
the rule on top is the longest.  Everything is a DataFrame expression.
"""

from __future__ import annotations

import string

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ledgerloom.llm.saved import saved

ALLOW, BLOCK = "allow", "block"


def lower_ascii(text: Column) -> Column:
    return F.translate(text, string.ascii_uppercase, string.ascii_lowercase)


def host_and_path(url: Column) -> tuple[Column, Column]:
    """What stands after the first ``://`` up to the path, and the path; both empty without ``://``."""
    at = F.locate("://", url)
    rest = F.when(at > 0, url.substr(at + 3, F.length(url))).otherwise("")
    return lower_ascii(F.regexp_extract(rest, r"^[^/?#]*", 0)), F.regexp_extract(rest, r"^[^/?#]*([^?#]*)", 1)


def sort_key(labels: Column, path: Column) -> Column:
    """Bytes that sort by domain, subdomain and path.  A host holds no slash, so the first one ends it."""
    return F.concat(F.array_join(F.reverse(labels), "."), F.lit("/"), path).cast("binary")


def boundaries(rules: DataFrame) -> DataFrame:
    """Where each rule's interval opens and closes.  No byte of UTF-8 text reaches 0xFF."""
    labels = F.split("host", r"\.")
    listed = rules.filter(F.col("verdict").isin(ALLOW, BLOCK)).select(lower_ascii(F.col("host")).alias("host"), "path", "verdict")
    one_each = listed.filter("host is not null and path is not null").groupBy("host", "path").agg(F.max("verdict").alias("verdict"))
    rule = F.struct(
        F.length(F.concat("host", "path")).alias("length"), F.length("host").alias("host_length"), F.concat("host", "path").alias("text"), "verdict"
    )
    own = one_each.select(sort_key(labels, F.col("path")).alias("key"), rule.alias("rule"))
    ends = F.array(F.struct(F.col("key"), F.lit(1).alias("step")), F.struct(F.concat("key", F.lit(b"\xff")).alias("key"), F.lit(-1).alias("step")))
    return own.select("rule", F.explode(ends).alias("end")).select("end.key", "end.step", "rule")


def top_rules(places: DataFrame) -> DataFrame:
    """Sweep ``places`` (key, id, step, rule) and give each URL place the rule on top of the stack.

    The sorted places are cut into cells of about equal size, wherever keys
    fall, and a rule that is still open where a cell begins opens again
    there.  The stack's height is the running sum of steps, and its top is
    the last rule that opened at that height.
    """
    order = ["key", F.col("step") == 0, "id"]  # a rule opens before the URL that equals it
    cells = saved(places.repartitionByRange(*order).withColumn("cell", F.spark_partition_id()), "url-cells")
    spans = cells.filter("step <> 0").groupBy("rule").agg(F.min("cell").alias("first"), F.max("cell").alias("last"), F.min("key").alias("key"))
    reopened = spans.filter("last > first").select(
        "key", F.lit(1).alias("step"), "rule", F.explode(F.sequence(F.col("first") + 1, F.col("last"))).alias("cell"), F.lit(True).alias("carried")
    )
    swept = cells.withColumn("carried", F.lit(False)).unionByName(reopened, allowMissingColumns=True)
    sweep = Window.partitionBy("cell").orderBy(F.col("carried").desc(), *order)
    level = Window.partitionBy("cell", "height").orderBy(F.col("carried").desc(), *order)
    opened = F.when(F.col("step") > 0, F.col("rule"))
    return (
        swept.withColumn("height", F.sum("step").over(sweep.rowsBetween(Window.unboundedPreceding, Window.currentRow)))
        .withColumn("top", F.last(opened, ignorenulls=True).over(level.rowsBetween(Window.unboundedPreceding, Window.currentRow)))
        .filter("step = 0")
        .drop("rule")
    )


def judge_urls(pages: DataFrame, rules: DataFrame, url: str = "url", otherwise: str = ALLOW) -> DataFrame:
    """Add ``host``, ``path``, ``rule`` and ``verdict`` to ``pages``, replacing such columns.

    ``rules`` has ``host``, ``path`` and ``verdict`` (``allow`` or ``block``);
    rows with a null or another verdict are no rules.  A rule fits a URL whose
    host is the rule's or a subdomain of it and whose path starts with the
    rule's.  Of several, the longest text wins, then the longer host; of equal
    rules that disagree, ``block``.  A URL without a fitting rule gets
    ``otherwise`` and a null rule.

    A URL stands in the sweep once for its host and once for each parent
    domain, up to the depth of the deepest rule.  Null URLs and those without
    ``://`` have an empty host and path; repeated rows are judged each.  Pass
    only the columns that the result needs: they are shuffled.
    """
    keep = [c for c in pages.columns if c not in ("host", "path", "rule", "verdict")]
    ends = saved(boundaries(rules), "url-rules")
    domain = F.split_part(F.col("key").cast("string"), F.lit("/"), F.lit(1))
    deepest = ends.filter("step > 0").agg(F.max(F.size(F.split(domain, r"\.")))).first()[0] or 1
    host, path = host_and_path(F.coalesce(F.col(url), F.lit("")))
    read = pages.select(F.struct(*keep).alias("page"), host.alias("host"), path.alias("path"), F.monotonically_increasing_id().alias("id"))
    labels = F.split("host", r"\.")
    depths = F.sequence(F.lit(1), F.least(F.size(labels), F.lit(deepest)))
    places = read.select("*", F.explode(depths).alias("depth")).select(
        sort_key(F.slice(labels, F.size(labels) - F.col("depth") + 1, F.col("depth")), F.col("path")).alias("key"),
        "id",
        F.lit(0).alias("step"),
        F.when(F.col("depth") == 1, F.struct("page", "host", "path")).alias("row"),
    )
    judged = top_rules(places.unionByName(ends, allowMissingColumns=True))
    best = judged.groupBy("id").agg(F.first("row", ignorenulls=True).alias("row"), F.max("top").alias("top"))
    return best.select(
        "row.page.*", "row.host", "row.path", F.col("top.text").alias("rule"), F.coalesce("top.verdict", F.lit(otherwise)).alias("verdict")
    )
