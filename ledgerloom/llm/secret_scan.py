"""Find credentials in texts and drop false positives with a random forest.

Everything runs as DataFrame expressions and Spark ML, without Python on the
executors.
"""

from __future__ import annotations

from pyspark.ml import PipelineModel
from pyspark.ml.classification import RandomForestClassifier
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.ml.pipeline import Pipeline
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerloom.llm.saved import saved

MASK = "[SECRET]"
DICTIONARY_WORDS = 3000
TRAINING_ROWS = 20_000
KEY_NAMES = r"(?i:pass(?:word|wd|phrase|code)?|pwd|secrets?|tokens?|api[_-]?key|access[_-]?key|auth(?:orization)?|credentials?|bearer|private|(?<![a-z])key)(?![a-z])"
# Shortest value after a key name or an assignment, and shortest run of key characters anywhere else.
SHORTEST, SHORTEST_RUN = 8, 16
RUN = "[A-Za-z0-9+/_.-]"
QUOTES = r"[\\\"'`]"
ENDS = r"\s\"'`<>,;(){}\[\]\\"
# A value ends where another field, parameter or part of an address may begin; after "name=" it may hold more signs.
VALUE = rf"(?=[^{ENDS}:=?]{{{SHORTEST}}})(?:[^{ENDS}:=?&]|&(?!\w+=))++"
KEY_VALUE = (
    rf"(?!\w{{1,20}}://|[^{ENDS}?&]*+[?&]\w+=)"
    rf"(?:(?<=[\"'`])[^\s\"'`\\]{{{SHORTEST},}}+(?={QUOTES})|(?=[^{ENDS}]{{{SHORTEST}}})(?:[^{ENDS}&]|&(?!\w+=))++)"
)
KEYED = rf"(?<!{RUN}){RUN}*?{KEY_NAMES}[\w-]*+"
CANDIDATE = (
    rf"({KEYED}{QUOTES}*+\]?\s{{0,9}}+[:=]+>?\s{{0,9}}+{QUOTES}*+)({KEY_VALUE})"
    rf"|({KEYED}(?:\s{{1,9}}+(?:is\s++)?|>){QUOTES}*+|[:=]\s{{0,9}}+{QUOTES}*+)({VALUE})"
    rf"|(?<!{RUN})({RUN}{{{SHORTEST_RUN},}}+)"
)
MARK = "\x01"  # set around candidates
# Up to two words before a candidate, but nothing of another field or parameter.
NEAR = r"(?:[^\s,;{}&]+\s+){0,2}[^\s,;{}&]*$"
PLAIN_NAMES = r"(?i)(commit|sha\d*|md5|checksum|digest|version|release|build|isbn|issn|doi|order|invoice|tracking|uuid|guid|card|phone|tel|serial|id)\W*$"
# The next word, in the same field, may tell that a value is none to hide.
SAID_AFTER = r"(?i)^[\"'`]?[\s(\[#/-]*(example|sample|placeholder|dummy|fake|checksum|digest|commit)\b"
FEATURES = ["length", "transitions", "digits", "capitals", "distinct", "dictionary", "signs", "path_marks", "key_name", "plain_name", "assigned", "said_after", "sample_path"]


def common_words(docs: DataFrame, text: str = "text") -> Column:
    """An array literal of the ``DICTIONARY_WORDS`` most frequent words of three letters or more."""
    rows = (
        docs.select(F.explode(F.regexp_extract_all(F.lower(text), F.lit(r"\p{L}{3,}"), F.lit(0))).alias("word"))
        .groupBy("word")
        .count()
        .orderBy(F.col("count").desc(), "word")
        .limit(DICTIONARY_WORDS)
        .collect()
    )
    return F.split(F.lit(" ".join(r.word for r in rows) or "the"), " ")


def candidates(docs: DataFrame, text: str = "text", path: str | None = None) -> DataFrame:
    """Every candidate of every text, with its surroundings.

    Returns ``text_hash``, ``path``, ``candidate``, ``before`` and ``after`` with
    the input rows' other columns left out; a null text has none.
    """
    marked = F.regexp_replace(F.translate(text, MARK, " "), CANDIDATE, f"$1$3{MARK}$2$4$5{MARK}")
    parts = docs.select(F.xxhash64(text).alias("text_hash"), (F.col(path) if path else F.lit("")).cast("string").alias("path"), F.split(marked, MARK).alias("parts"))
    part = lambda i: F.coalesce(F.get("parts", i), F.lit(""))
    # Every second part is a candidate.  A long name before a value is one too, so it is read with what follows it.
    places = F.filter(F.sequence(F.lit(0), F.size("parts") - 1), lambda i: i % 2 == 1)
    found = F.transform(places, lambda i: F.struct(part(i).alias("candidate"), F.substring(F.concat(part(i - 2), part(i - 1)), -80, 80).alias("before"), F.substring(part(i + 1), 1, 40).alias("after")))
    return (
        parts.select("text_hash", "path", F.explode_outer(found).alias("found"))
        .select("text_hash", "path", F.regexp_replace("found.candidate", r"[.:=-]+$", "").alias("candidate"), F.regexp_extract("found.before", NEAR, 0).alias("before"), "found.after")
        .filter(F.length("candidate") >= SHORTEST)
    )


def with_features(found: DataFrame, dictionary: Column) -> DataFrame:
    """What the forest sees of a candidate: its shape, its words and its surroundings."""
    size = F.length("candidate")
    kinds = F.regexp_replace(F.regexp_replace(F.regexp_replace("candidate", "[A-Z]", "A"), "[a-z]", "a"), "[0-9]", "0")
    known = F.filter(F.regexp_extract_all(F.lower("candidate"), F.lit(r"\p{L}{3,}"), F.lit(0)), lambda w: F.array_contains(dictionary, w))
    columns = {
        "length": F.least(size, F.lit(200)),
        "transitions": F.regexp_count(kinds, F.lit("A(?=[^A])|a(?=[^a])|0(?=[^0])")) / size,
        "digits": F.regexp_count("candidate", F.lit("[0-9]")) / size,
        "capitals": F.regexp_count("candidate", F.lit("[A-Z]")) / size,
        "distinct": F.size(F.array_distinct(F.split("candidate", ""))) / F.least(size, F.lit(40)),
        "dictionary": F.aggregate(known, F.lit(0), lambda n, w: n + F.length(w)) / size,
        "signs": F.regexp_count("candidate", F.lit(r"[^\p{L}0-9/._-]")) / size,
        "path_marks": F.regexp_count("candidate", F.lit(r"[/._-]")) / size,
        "key_name": F.col("before").rlike(KEY_NAMES).cast("int"),
        "plain_name": F.col("before").rlike(PLAIN_NAMES).cast("int"),
        "assigned": F.col("before").rlike(rf"[:=]>?\s*{QUOTES}*$").cast("int"),
        "said_after": (F.col("after").rlike(SAID_AFTER) if "after" in found.columns else F.lit(False)).cast("int"),
        "sample_path": F.coalesce(F.col("path").rlike(r"(?i)(^|[/_.-])(test|example|sample|fixture|mock|dummy)"), F.lit(False)).cast("int"),
    }
    return found.withColumns({name: value.cast("double") for name, value in columns.items()})


def starter_findings(spark: SparkSession, dictionary: Column, rows: int = 16_000) -> DataFrame:
    """Labelled findings of common credential formats and of what is mistaken for them.

    For use until reviewed findings of one's own are at hand.  Values come
    from hashes of the row number and look-alikes from the dictionary.
    """
    pick = lambda i, n: (F.pmod(F.xxhash64(F.lit(i), F.col("id")), n) + 1).cast("int")
    base = (
        spark.range(rows)
        .withColumn("random", F.sha2(F.concat(F.lit("finding"), F.col("id")), 256))
        .withColumn("letters", F.translate(F.base64(F.unhex("random")), "+/=", "xyz"))
        .withColumn("digits", F.translate("random", "abcdef", "123456"))
        .withColumns({f"word{i}": F.element_at(dictionary, pick(i, F.size(dictionary))) for i in range(1, 6)})
        .withColumn("sign", F.element_at(F.split(F.lit("& ! @ # $ % * ^"), " "), pick(8, F.lit(8))))
    )
    random, letters, digits, sign = (F.col(c) for c in ("random", "letters", "digits", "sign"))
    word = lambda i: F.col(f"word{i}")
    # Without digits: as letters of both cases, and as small letters.
    mixed, small = F.translate(letters, "0123456789", "QzXvKjWqZx"), F.translate(random, "0123456789abcdef", "qzxvkjwpmtrygbnd")
    some = lambda column, least, most: F.substring(column, F.lit(1), pick(7, F.lit(most - least + 1)) + (least - 1))
    memorable = F.concat(F.initcap(word(2)), sign, F.substring(digits, 1, 4))
    scrambled = F.concat(F.substring(letters, 1, 5), F.substring(digits, 1, 2), sign, F.substring(letters, 6, 4))
    plain = F.concat(F.reverse(word(2)), word(3))  # a word that the dictionary lacks
    cases = [
        # label, text before, value
        (1, F.concat(word(1), F.lit(" ")), F.concat(F.lit("AKIA"), F.upper(F.substring(letters, 1, 16)))),
        (1, F.concat(word(1), F.lit(" ")), F.concat(F.lit("AKIA"), F.upper(F.substring(mixed, 1, 16)))),
        (1, F.concat(word(1), F.lit(" ")), F.concat(F.lit("ghp_"), F.substring(letters, 1, 36))),
        (1, F.concat(word(1), F.lit(' token = "')), F.substring(random, 1, 40)),
        (1, F.concat(word(1), F.lit(" password=")), F.substring(random, 1, 18)),
        (1, F.lit("api_key: "), F.substring(letters, 1, 32)),
        (1, F.lit("aws secret = "), F.substring(letters, 1, 40)),
        (1, F.concat(word(1), F.lit(" ")), F.substring(letters, 1, 40)),
        (1, F.concat(word(1), F.lit(" ")), some(mixed, 20, 40)),
        (1, F.concat(word(1), F.lit(' password = "')), memorable),
        (1, F.concat(word(1), F.lit(" password is ")), memorable),
        (1, F.concat(word(1), F.lit(' = "')), scrambled),
        (1, F.lit("secret: "), scrambled),
        (1, F.concat(word(1), F.lit(" pwd=")), some(letters, 8, 15)),
        (1, F.lit('"password":"'), some(mixed, 8, 24)),
        (1, F.concat(word(1), F.lit(" password=")), some(small, 8, 24)),
        (1, F.lit('passphrase = "'), F.concat(word(2), word(3), word(4), word(5))),
        (0, F.concat(word(1), F.lit(" ")), F.substring(digits, 1, 16)),
        (0, F.lit("card number "), F.substring(digits, 1, 16)),
        (0, F.lit("commit "), F.substring(random, 1, 40)),
        (0, F.lit("sha256: "), random),
        (0, F.lit("uuid "), F.concat_ws("-", *[F.substring(random, a, n) for a, n in ((1, 8), (9, 4), (13, 4), (17, 4), (21, 12))])),
        (0, F.concat(word(1), F.lit(" ")), F.concat_ws("-", word(2), word(3), word(4), F.substring(digits, 1, 4))),
        (0, F.lit("see "), F.concat_ws("/", word(2), word(3), F.concat(word(4), F.substring(digits, 1, 2), F.lit(".html")))),
        (0, F.lit("version "), F.concat_ws(".", F.substring(digits, 1, 2), word(2), word(3), F.substring(digits, 3, 6))),
        (0, F.concat(word(1), F.lit(" ")), F.concat(word(2), F.initcap(word(3)), F.initcap(word(4)), F.substring(digits, 1, 1))),
        (0, F.concat(word(1), F.lit(" ")), F.concat(plain, F.reverse(word(4)), word(5))),
        (0, F.concat(word(1), F.lit(" ")), F.upper(F.concat(plain, F.reverse(word(4))))),
        (0, F.concat(word(1), F.lit(" ")), F.initcap(F.concat(plain, F.reverse(word(4)), word(5)))),
        (0, F.concat(word(1), F.lit(" ")), F.concat(word(2), F.initcap(word(3)), F.initcap(word(4)), F.initcap(word(5)))),
        (0, F.concat(word(1), F.lit(": ")), F.initcap(plain)),
        (0, F.concat(word(1), F.lit(" = ")), F.concat_ws(".", word(2), word(3), word(4))),
        (0, F.concat(word(1), F.lit(": ")), F.concat(word(2), F.lit("@"), word(3), F.lit(".com"))),
        (0, F.concat(word(1), F.lit(": ")), F.concat_ws("-", F.substring(digits, 1, 4), F.substring(digits, 5, 2), F.substring(digits, 7, 2))),
        (0, F.concat(word(1), F.lit("=")), some(digits, 8, 15)),
        (0, F.lit("https:"), F.concat(F.lit("//"), F.concat_ws(".", word(2), word(3), F.lit("com/")), word(4))),
        (0, F.lit("the secret "), plain),
        (0, F.lit("a token "), F.concat_ws("-", word(2), word(3))),
        (0, F.lit("password: "), F.repeat(F.lit("*"), 10)),
        (0, F.lit("password = "), F.concat(F.lit("$"), F.upper(F.concat_ws("_", word(2), word(3))))),
        (0, F.lit("token = "), F.concat_ws(".", word(2), word(3), word(4))),
        (0, F.concat(word(1), F.lit(" ")), F.repeat(F.lit("-"), 30)),
    ]
    # In places for samples, or called one by the next word, even a well-formed value is none to hide.
    place = pick(6, F.lit(6))
    path = F.when(place == 1, F.concat(F.lit("tests/fixtures/"), word(5))).when(place < 5, F.concat(F.lit("src/"), word(5))).otherwise("")
    after = F.when(place == 2, F.lit(" (example)")).otherwise(F.concat(F.lit(" "), word(5)))
    made = [F.struct(F.when(place > 2, float(label)).otherwise(0.0).alias("label"), before.alias("before"), value.alias("candidate"), after.alias("after"), path.alias("path")) for label, before, value in cases]
    # One row in turn for each case; the others stay null.
    turn = F.col("id") % len(cases)
    chosen = F.coalesce(*[F.when(turn == i, case) for i, case in enumerate(made)])
    return base.select(F.explode(F.array(chosen)).alias("x")).select("x.*").filter(F.length("candidate") >= SHORTEST)


def train(labelled: DataFrame, dictionary: Column, trees: int = 40, depth: int = 8) -> PipelineModel:
    """A forest over at most ``TRAINING_ROWS`` of the labelled findings, taken by hash.

    ``labelled`` has ``candidate``, ``before``, ``path``, ``label`` (1: a secret)
    and, if known, the text ``after``.
    """
    rows = with_features(labelled, dictionary).select(*FEATURES, "label", F.xxhash64("candidate", "before").alias("draw"))
    bounded = saved(rows.orderBy("draw", *FEATURES).limit(TRAINING_ROWS).drop("draw"), "secret-training")
    forest = RandomForestClassifier(featuresCol="features", labelCol="label", numTrees=trees, maxDepth=depth, seed=17)
    return Pipeline(stages=[VectorAssembler(inputCols=FEATURES, outputCol="features"), forest]).fit(bounded)


def scan(docs: DataFrame, labelled: DataFrame | None = None, text: str = "text", path: str | None = None, least: float = 0.5) -> DataFrame:
    """Secrets of every distinct text: ``text_hash``, ``secret`` and ``score``.

    ``score`` is the forest's probability; findings below ``least`` are false
    positives and left out.  ``text_hash`` is ``xxhash64`` of the text, so
    copies of a text share their findings whatever their keys.
    """
    dictionary = common_words(docs, text)
    model = train(labelled if labelled is not None else starter_findings(docs.sparkSession, dictionary), dictionary)
    judged = model.transform(with_features(candidates(docs, text, path), dictionary))
    score = vector_to_array("probability")[1]
    return judged.groupBy("text_hash", F.col("candidate").alias("secret")).agg(F.max(score).alias("score")).filter(F.col("score") >= least)


def masked(docs: DataFrame, secrets: DataFrame, text: str = "text") -> DataFrame:
    """``docs`` with every secret in ``text`` replaced by ``MASK``; other texts stay as they are."""
    longest = F.array_sort(F.collect_set("secret"), lambda a, b: F.length(b) - F.length(a))
    lists = secrets.groupBy("text_hash").agg(longest.alias("secrets"))
    rows = docs.select(F.struct(*docs.columns).alias("row"), F.col(text).alias("text"), F.xxhash64(text).alias("of"))
    clean = F.aggregate(F.coalesce("secrets", F.array().cast("array<string>")), F.col("text"), lambda t, s: F.replace(t, s, F.lit(MASK)))
    joined = rows.join(lists, F.col("of") == F.col("text_hash"), "left")
    return joined.select(*[(clean if c == text else F.col("row")[c]).alias(c) for c in docs.columns])
