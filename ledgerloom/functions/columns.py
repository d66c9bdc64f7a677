"""Column expressions: text cleaning, identifiers, dates and JSON checks."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Leading or trailing white space, Unicode-aware (tabs and newlines included).
_EDGE_SPACE = r"(?U)^\s+|\s+$"


def col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def strip_ws(c: Column | str) -> Column:
    """Remove leading and trailing white space, unlike ``trim`` which keeps tabs."""
    return F.regexp_replace(col(c), _EDGE_SPACE, "")


def is_digits(c: Column | str) -> Column:
    """True when the text is non-empty and only ASCII digits."""
    return col(c).rlike("^[0-9]+$")


def int_text(c: Column | str) -> Column:
    """Digit text read as an integer and written back: leading zeros dropped."""
    return F.regexp_replace(col(c), "^0+(?=[0-9])", "")


def pad_cik(c: Column | str) -> Column:
    """A digit CIK as a 10-digit zero-padded text; longer values stay whole.

    ``lpad`` alone would truncate an 11-digit value, hence the guard.
    """
    digits = int_text(c)
    return F.when(F.length(digits) < 10, F.lpad(digits, 10, "0")).otherwise(digits)


def norm_cik(c: Column | str) -> Column:
    """Pad a CIK that is all digits after trimming; other values become null."""
    t = strip_ws(c)
    return F.when(is_digits(t), pad_cik(t))


def iso_date(c: Column | str) -> Column:
    """Parse ISO ``yyyy-MM-dd`` text; empty or malformed text gives null.

    Plain dates are cast, which costs far less than parsing by a pattern; only
    other text that is not empty goes through the pattern.
    """
    text = col(c)
    plain = text.rlike(r"^[0-9]{4}-[0-9]{2}-[0-9]{2}\z")
    return F.when(plain, text.try_cast("date")).when(text != "", F.call_function("try_to_date", text, F.lit("yyyy-MM-dd")))


def family_of(form: Column | str) -> Column:
    """Store family of a form: annual when it mentions 10-K or 20-F anywhere."""
    f = col(form)
    return F.when(f.contains("10-K") | f.contains("20-F"), F.lit("annual")).otherwise(
        F.lit("quarterly")
    )


def accession_filer(acc: Column | str) -> Column:
    """The filer prefix of an accession number (text before the first dash)."""
    return F.substring_index(col(acc), "-", 1)


def strict_json(text: Column | str) -> Column:
    """True when the text is exactly one strictly valid JSON value.

    ``try_parse_json`` rejects single quotes, NaN and trailing commas but
    accepts trailing text after the first value; wrapping the text in an
    array and counting its elements catches that.
    """
    t = col(text)
    return (
        F.call_function("try_parse_json", t).isNotNull()
        & (F.call_function("json_array_length", F.concat(F.lit("["), t, F.lit("]"))) == 1)
    )


def variant_type(v: Column) -> Column:
    """The top-level JSON type of a variant: OBJECT, ARRAY, STRING, BOOLEAN, VOID or a number type."""
    return F.regexp_extract(F.call_function("schema_of_variant", v), r"^([A-Z]+)", 1)


def json_entries(text: Column | str) -> Column:
    """The top-level entries of a JSON object, as ``array<struct<key, value, kind>>``.

    ``value`` is a variant and ``kind`` its top-level JSON type (``OBJECT``,
    ``ARRAY``, ``STRING``, ``BOOLEAN``, ``VOID`` or a number type such as
    ``BIGINT``, ``DECIMAL`` or ``DOUBLE``), computed once per entry.

    Keys keep the order of their first appearance and a repeated key takes
    its last value, as Python's ``json`` module does; this relies on the
    session's ``spark.sql.mapKeyDedupPolicy`` being ``LAST_WIN`` (see
    :func:`ledgerloom.session.prepare`).  Text that is not exactly one valid
    JSON object gives null; ``{}`` gives an empty array.  The text is parsed
    once for the entries (plus once for the strictness check).
    """
    t = col(text)
    is_object = strict_json(t) & F.regexp_like(t, F.lit(r"^\s*\{"))
    parsed = F.map_from_entries(F.map_entries(F.from_json(t, "map<string,variant>")))
    typed = F.transform(
        F.map_entries(parsed),
        lambda e: F.struct(e["key"].alias("key"), e["value"].alias("value"), variant_type(e["value"]).alias("kind")),
    )
    return F.when(is_object, typed)


def explode_entries(df, column: str = "entries", name: str = "e"):
    """One row per element of an array column (``name``); null or empty arrays give no rows.

    Uses ``explode_outer`` and drops the null rows afterwards: a plain
    ``explode`` lets the optimizer infer a ``size(...) > 0`` filter and push
    it below the projection that builds the array, which repeats the whole
    (JSON-parsing) expression there.
    """
    return df.select(
        *[c for c in df.columns if c != column], F.explode_outer(column).alias(name)
    ).filter(F.col(name).isNotNull())


def date_text(c: Column | str) -> Column:
    """A date as ISO ``yyyy-MM-dd`` text."""
    return F.date_format(col(c), "yyyy-MM-dd")


def month_end(c: Column | str) -> Column:
    """The last calendar day of the date's month."""
    return F.last_day(col(c))
