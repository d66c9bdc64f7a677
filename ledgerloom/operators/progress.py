"""The progress log: outcome lines appended per processed item, and per-run tallies."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerloom.functions.columns import date_text

PROGRESS_COLUMNS = ["run_id", "ts", "ticker", "cik", "form_type", "status", "report_date", "error"]


def _counts() -> list:
    status = F.col("status")
    ok = F.sum((status == "ok").cast("long"))
    skipped = F.sum((status == "skipped").cast("long"))
    total = F.count(F.lit(1))
    return [
        ok.alias("ok"),
        skipped.alias("skipped"),
        (total - ok - skipped).alias("errors"),
        (ok + skipped).alias("done"),
        total.alias("total"),
    ]


def outcome_counts(lines: DataFrame) -> DataFrame:
    """Per run: ok, skipped, errors (every other status), done (ok + skipped) and total.

    Every line counts, repeats included; statuses compare exactly.  Built
    from plain sums, so it also runs as a streaming aggregation.
    """
    return lines.groupBy("run_id").agg(*_counts())


def run_summary(lines: DataFrame) -> DataFrame:
    """Outcome counts per run, with the first and last line times (local time, no zone)."""
    ts = F.col("ts").try_cast("timestamp_ntz")
    return lines.groupBy("run_id").agg(*_counts(), F.min(ts).alias("first_ts"), F.max(ts).alias("last_ts"))


def progress_lines(outcomes: DataFrame, now: dt.datetime, run_id: str = "run-new") -> DataFrame:
    """One log line per outcome: run id, local time with microseconds, item fields, status, error."""
    stamp = now.replace(tzinfo=None).isoformat(timespec="microseconds")
    error = F.col("error") if "error" in outcomes.columns else F.lit(None).cast("string")
    return outcomes.select(
        F.lit(run_id).alias("run_id"),
        F.lit(stamp).alias("ts"),
        "ticker",
        "cik",
        "form_type",
        "status",
        date_text("report_date").alias("report_date"),
        error.alias("error"),
    )


def append_progress(lines: DataFrame, folder: str) -> None:
    """Append JSON lines to the log folder; earlier lines are never rewritten or reordered."""
    lines.select(*PROGRESS_COLUMNS).write.mode("append").json(folder)
