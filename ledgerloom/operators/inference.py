"""Batch model inference on the executors.

A backend is any picklable callable ``backend(prompt, context) -> str``
(``context`` is the prompt row as a dict) with a ``name`` attribute naming
its model.  It is shipped to the executors with the task and called once
per prompt inside ``mapInPandas``, so prompts stream through Arrow batches
and no prompt or response passes through the driver.  The model call is the
only Python on the executors; everything before and after is built-in
column work.

Model calls are side effects that Spark may repeat (task retries, several
actions on one plan), so :func:`infer_once` writes each result once, keyed
by a hash of the prompt and the model, and later steps read that table;
prompts already answered there are never sent again.
"""

from __future__ import annotations

import time
from collections.abc import Callable, Iterator, Mapping

import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.utils import AnalysisException

from ledgerloom.session import run_folder

RESULT_FIELDS = [
    T.StructField("text", T.StringType()),
    T.StructField("model", T.StringType()),
    T.StructField("attempts", T.IntegerType()),
    T.StructField("error", T.StringType()),
]


def prompt_key(prompt: F.Column | str, model: F.Column | str) -> F.Column:
    """A stable key of (prompt, model) for the response table."""
    p = F.col(prompt) if isinstance(prompt, str) else prompt
    m = F.col(model) if isinstance(model, str) else model
    return F.sha2(F.concat_ws("\u0000", m, p), 256)


def _caller(
    backends: Mapping[str, Callable], fallback: str, retries: int, backoff: float, max_tokens: int
) -> Callable[[Iterator[pd.DataFrame]], Iterator[pd.DataFrame]]:
    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for pdf in batches:
            texts, models, attempts, errors = [], [], [], []
            for row in pdf.to_dict("records"):
                backend = backends.get(row.get("backend") or fallback) or backends[fallback]
                context = dict(row, max_tokens=max_tokens)
                text, error, n = None, None, 0
                for n in range(1, retries + 1):
                    try:
                        text = backend(row["prompt"], context)
                        error = None
                        break
                    except Exception as exc:  # a failed call is retried, then reported as a row
                        error = f"{type(exc).__name__}: {exc}"
                        if n < retries and backoff > 0:
                            time.sleep(backoff * n)
                texts.append(text)
                models.append(getattr(backend, "name", type(backend).__name__))
                attempts.append(n)
                errors.append(error)
            yield pdf.assign(text=texts, model=models, attempts=attempts, error=errors)

    return run


def infer(
    prompts: DataFrame,
    backends: Mapping[str, Callable],
    fallback: str = "local",
    retries: int = 3,
    backoff: float = 5.0,
    max_tokens: int = 32000,
    concurrency: int | None = None,
) -> DataFrame:
    """Run each prompt through its backend, returning text, model, attempts and error.

    ``prompts`` has a ``prompt`` column and optionally ``backend`` (a key of
    ``backends``; unknown or missing names use ``fallback``, so rows routed
    to an unconfigured remote backend run locally).  A failed call is retried
    up to ``retries`` attempts with a linear back-off; a row that still fails
    carries its error instead of failing the job.  ``concurrency`` caps the
    number of simultaneous calls by capping the number of tasks.
    """
    if fallback not in backends:
        raise ValueError(f"fallback backend {fallback!r} is not configured")
    source = prompts.repartition(concurrency) if concurrency else prompts
    schema = T.StructType(list(source.schema.fields) + RESULT_FIELDS)
    return source.mapInPandas(_caller(dict(backends), fallback, retries, backoff, max_tokens), schema)


def infer_once(
    spark: SparkSession,
    prompts: DataFrame,
    backends: Mapping[str, Callable],
    responses: str,
    **options,
) -> DataFrame:
    """Infer only prompts not answered yet, append their results to ``responses`` and return all.

    Results are keyed by ``prompt_key(prompt, model name of the backend the
    row routes to)``; a second run over the same prompts makes no model
    calls.  Failed rows are stored too, with their error, and are retried by
    the next run (only successful keys count as answered).
    """
    names = {k: getattr(v, "name", type(v).__name__) for k, v in backends.items()}
    fallback = options.get("fallback", "local")
    route = F.coalesce(F.col("backend"), F.lit(fallback)) if "backend" in prompts.columns else F.lit(fallback)
    mapping = F.create_map(*[x for k, v in names.items() for x in (F.lit(k), F.lit(v))])
    keyed = prompts.withColumn("_model", F.coalesce(mapping[route], F.lit(names[fallback]))).withColumn(
        "prompt_key", prompt_key("prompt", "_model")
    )
    done = read_responses(spark, responses)
    todo = keyed
    if done is not None:
        answered = done.filter(F.col("error").isNull()).select("prompt_key").distinct()
        todo = keyed.join(answered, "prompt_key", "left_anti")
    fresh = infer(todo.drop("_model").dropDuplicates(["prompt_key"]), backends, **options)
    fresh.select("prompt_key", "text", "model", "attempts", "error", F.current_timestamp().alias("answered_at")).write.mode(
        "append"
    ).parquet(responses)
    stored = read_responses(spark, responses)
    latest = stored.groupBy("prompt_key").agg(
        F.max(F.struct(F.col("error").isNull().alias("_ok"), "answered_at", "text", "model", "attempts", "error")).alias("r")
    ).select("prompt_key", "r.text", "r.model", "r.attempts", "r.error")
    # Spark takes two reads of one folder for the same, whatever was added in
    # between.  A later call on these rows must therefore not read it again.
    answered = keyed.drop("_model").join(latest, "prompt_key", "left")
    path = run_folder(spark, "answered")
    answered.write.parquet(path)
    return spark.read.schema(answered.schema).parquet(path)


def read_responses(spark: SparkSession, path: str) -> DataFrame | None:
    try:
        df = spark.read.parquet(path)
        df.schema
        return df
    except AnalysisException:
        return None


class ReplayBackend:
    """A backend that answers from a log of earlier responses instead of calling a model.

    The prompt rows carry the logged answer in ``column`` (joined in by
    :func:`with_logged_answers`); a prompt without one fails like an
    unreachable model.  Replaying makes a whole pipeline run repeatable.
    """

    def __init__(self, name: str = "replay", column: str = "logged_answer"):
        self.name = name
        self.column = column

    def __call__(self, prompt: str, context: dict) -> str:
        answer = context.get(self.column)
        if answer is None or (isinstance(answer, float) and answer != answer):
            raise LookupError("no logged response for this prompt")
        return answer


def logged_answers(completions: DataFrame) -> DataFrame:
    """The answer of each logged response per (accession, kind), the latest request winning.

    ``completions`` is :func:`ledgerloom.operators.responses.split_reasoning`
    output.
    """
    return completions.groupBy("accession_number", "kind").agg(
        F.max(F.struct("request_id", "answer")).alias("_r")
    ).select("accession_number", "kind", F.col("_r.answer").alias("logged_answer"))


def with_logged_answers(prompts: DataFrame, answers: DataFrame, kind: str) -> DataFrame:
    """Attach the logged answer of each prompt's filing for one kind of request."""
    return prompts.join(
        answers.filter(F.col("kind") == kind).select("accession_number", "logged_answer"),
        "accession_number",
        "left",
    )
