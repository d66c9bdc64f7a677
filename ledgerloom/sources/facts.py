"""A facts layout for per-filing work at scale: partitioned by a hash bucket of the filer.

The facts table is the largest input.  Jobs over all of it (available tags,
tag values) scan it once; jobs over a few filings at a time (a micro-batch
of the queue consumer, a resumed backfill) should not.  Written partitioned
by ``filer_bucket = pmod(xxhash64(cik), buckets)``, the facts of a small
set of filings are read from their filers' buckets only: the bucket numbers
(at most ``buckets`` integers) become a partition filter on the scan.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerloom.schemas import FACTS
from ledgerloom.sources.versions import publish, read_current

DEFAULT_BUCKETS = 256


def filer_bucket(cik: Column | str, buckets: int = DEFAULT_BUCKETS) -> Column:
    c = F.col(cik) if isinstance(cik, str) else cik
    return F.pmod(F.xxhash64(c), F.lit(buckets)).cast("int")


def write_facts_by_filer(facts: DataFrame, output: str, buckets: int = DEFAULT_BUCKETS) -> str:
    """Publish the facts partitioned by filer bucket as a new version of ``output``."""
    laid = facts.withColumn("filer_bucket", filer_bucket("cik", buckets)).repartition("filer_bucket")
    return publish(laid, output, ("filer_bucket",))


def read_facts_by_filer(spark: SparkSession, output: str) -> DataFrame:
    return read_current(spark, output, FACTS + ", filer_bucket int")


def facts_for_filings(facts: DataFrame, filings: DataFrame, buckets: int = DEFAULT_BUCKETS) -> DataFrame:
    """Facts of the given filings (``accession_number`` and ``cik``) from the bucketed layout."""
    wanted = filings.select("accession_number", filer_bucket("cik", buckets).alias("filer_bucket")).distinct()
    needed = sorted(r[0] for r in wanted.select("filer_bucket").distinct().collect())
    pruned = facts.filter(F.col("filer_bucket").isin(needed))
    return pruned.join(wanted, ["accession_number", "filer_bucket"], "left_semi").drop("filer_bucket")
