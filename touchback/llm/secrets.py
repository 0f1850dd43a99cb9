"""Secrets in texts: known forms, and strings that only a random source would make.

Known forms are assignments to names like ``password``, access keys and long hex
strings.  Every other unbroken string of 20 or more key characters goes through a
battery of tests over the alphabet of its likely encoding.  Each test asks whether
a structured string could look this random: by the evenness of its characters
(chi-squared) and by its runs of small letters, capitals and others, which are
taken together, and by the correlation of neighbouring characters, which can only
object.  Short strings prove little by themselves, and the share of false finds
among the strings of one text is held down by the Benjamini-Hochberg rule with
longer strings weighing more.

Everything is built from Spark's own functions in one pass without a shuffle.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

KINDS = ("assign", "access", "hex", "random")
ASSIGN = r"""(?i:password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)"""
ACCESS = r"AKIA[A-Z0-9]{12,}"
HEX = r"[0-9a-f]{32,}"
RANDOM = r"(?<![A-Za-z0-9+/_=-])[A-Za-z0-9+/_=-]{20,}+"
FALSE_SHARE = 0.01
MARK = "[SECRET]"

#: Alphabets by encoding; how far structured strings in them are from even use (sum of squared
#: shares times the alphabet's size, less one); and at how many places their kind of character changes.
_ENCODINGS = (
    (r"^[0-9a-f]+$", "0123456789abcdef", 0.6, 0.25),
    (r"^[0-9A-F]+$", "0123456789ABCDEF", 0.6, 0.25),
    (r"^[A-Z2-7]+$", "ABCDEFGHIJKLMNOPQRSTUVWXYZ234567", 1.1, 0.1),
    (r"^(?=.*[a-z])(?=.*[0-9])[a-z0-9]+$", "abcdefghijklmnopqrstuvwxyz0123456789", 1.0, 0.1),
    (r"^(?=.*[A-Z])(?=.*[0-9])[A-Z0-9]+$", "ABCDEFGHIJKLMNOPQRSTUVWXYZ0123456789", 1.0, 0.1),
    (r"^(?=.*[a-z])(?=.*[A-Z])(?=.*[0-9]).*[-_]", "ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789-_", 1.2, 0.45),
    (r"", "ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789+/", 1.2, 0.45),
)
#: Strings in which one of these encodings is likely: the first five, or capitals, small letters and digits together.
_ENCODED = "|".join([*(encoding[0] for encoding in _ENCODINGS[:5]), r"^(?=.*[a-z])(?=.*[A-Z])(?=.*[0-9])"])
#: Parts of strings that are also tested by themselves, such as a key behind ``id=`` or in a path.
_PART = r"[a-z0-9]{20,}|[A-Z0-9]{20,}"
_SPANS = "array<struct<kind:int,start:int,end:int,value:string>>"


def _found(kind: str, text: Column, pattern: str, maybe: Column, value: int = 0) -> Column:
    """Leftmost matches that do not overlap, with code point positions and the group ``value``."""
    whole, gaps = F.regexp_extract_all(text, F.lit(pattern), F.lit(0)), F.split(text, pattern, -1)
    steps = F.zip_with(whole, F.slice(gaps, 1, F.size(whole)), lambda m, gap: F.struct(F.length(gap).alias("gap"), F.length(m).alias("own"), m.alias("value")))
    if value:
        steps = F.zip_with(steps, F.regexp_extract_all(text, F.lit(pattern), F.lit(value)),
                           lambda s, v: F.struct(s["gap"].alias("gap"), s["own"].alias("own"), v.alias("value")))

    def add(seen: Column, step: Column) -> Column:
        start = seen["at"] + step["gap"]
        span = F.struct(F.lit(KINDS.index(kind)).alias("kind"), start.alias("start"), (start + step["own"]).alias("end"), step["value"].alias("value"))
        return F.struct((start + step["own"]).alias("at"), F.concat(seen["spans"], F.array(span)).alias("spans"))

    nothing = F.array().cast(_SPANS)
    spans = F.aggregate(steps, F.struct(F.lit(0).alias("at"), nothing.alias("spans")), add, lambda seen: seen["spans"])
    return F.when(maybe & F.regexp_like(text, F.lit(pattern)), spans).otherwise(nothing)


def _below(z: Column) -> Column:
    """Probability that a standard normal value lies below ``z`` (Zelen and Severo's approximation)."""
    t = 1 / (1 + 0.2316419 * F.abs(z))
    series = t * (0.319381530 + t * (-0.356563782 + t * (1.781477937 + t * (-1.821255978 + t * 1.330274429))))
    tail = F.exp(-z * z / 2) * 0.3989422804014327 * series
    return F.when(z < 0, tail).otherwise(1 - tail)


def _by_encoding(value: Column, pick: int) -> Column:
    chosen = F.lit(_ENCODINGS[-1][pick])
    for encoding in reversed(_ENCODINGS[:-1]):
        chosen = F.when(F.regexp_like(value, F.lit(encoding[0])), F.lit(encoding[pick])).otherwise(chosen)
    return chosen


def _tested(spans: Column) -> Column:
    """Each span with the probability that a structured string looks as random."""
    def parts(s: Column) -> Column:
        whole = F.rtrim(s["value"], F.lit("="))
        found = F.array_distinct(F.concat(F.array(whole), F.regexp_extract_all(whole, F.lit(_PART), F.lit(0))))
        return F.transform(found, lambda value: F.struct(s.alias("span"), value.alias("value")))

    read = F.flatten(F.transform(spans, parts))
    encoded = F.filter(read, lambda s: (F.length(s["value"]) >= 16) & F.regexp_like(s["value"], F.lit(_ENCODED)))
    known = F.transform(encoded, lambda s: F.struct(
        s["span"].alias("span"), s["value"].alias("value"), F.length(s["value"]).cast("double").alias("n"), F.split(s["value"], "").alias("signs"),
        *(_by_encoding(s["value"], pick).alias(name) for pick, name in ((1, "letters"), (2, "uneven"), (3, "changes")))))

    def counts(s: Column) -> Column:
        squares = F.aggregate(F.array_distinct(s["signs"]), F.lit(0.0), lambda total, c: total + F.pow(
            F.length(s["value"]) - F.length(F.replace(s["value"], c, F.lit(""))), F.lit(2)))
        return F.struct(
            s["span"].alias("span"), s["n"].alias("n"), F.length(s["letters"]).cast("double").alias("k"), s["uneven"].alias("uneven"), s["changes"].alias("changes"),
            squares.alias("squares"), F.size(F.regexp_extract_all(s["value"], F.lit("[a-z]+|[A-Z]+|[^a-zA-Z]+"), F.lit(0))).alias("runs"),
            F.transform(s["signs"], lambda c: F.instr(s["letters"], c).cast("double")).alias("at"))

    def moments(s: Column) -> Column:
        later = F.zip_with(F.slice(s["at"], 1, F.size(s["at"]) - 1), F.slice(s["at"], 2, F.size(s["at"])), lambda a, b: a * b)
        sums = {"mean": F.aggregate(s["at"], F.lit(0.0), lambda t, v: t + v) / s["n"], "square": F.aggregate(s["at"], F.lit(0.0), lambda t, v: t + v * v) / s["n"],
                "product": F.aggregate(later, F.lit(0.0), lambda t, v: t + v) / (s["n"] - 1)}
        return F.struct(*(s[c].alias(c) for c in ("span", "n", "k", "uneven", "changes", "squares", "runs")), *(v.alias(c) for c, v in sums.items()))

    def chance(s: Column) -> Column:
        n, k, shift = s["n"], s["k"], s["n"] * s["uneven"]
        even = (k / n * s["squares"] - n - (k - 1 + shift)) / F.sqrt(2 * (k - 1) + 4 * shift)
        runs = (s["changes"] * (n - 1) - (s["runs"] - 1)) / (F.sqrt(n - 1) / 2)
        serial = (s["product"] - s["mean"] * s["mean"]) / F.greatest(s["square"] - s["mean"] * s["mean"], F.lit(1e-9))
        return F.struct(s["span"].alias("span"), n.alias("n"), F.greatest(_below((even + runs) / 2 ** 0.5), _below((F.abs(serial) - 0.8) * F.sqrt(n))).alias("chance"))

    return F.transform(F.transform(F.transform(known, counts), moments), chance)


def _discoveries(tested: Column) -> Column:
    """Spans that pass the Benjamini-Hochberg rule, chances weighed by length."""
    lengths = F.aggregate(tested, F.lit(0.0), lambda total, s: total + s["n"])
    weighed = F.transform(tested, lambda s: F.struct((s["chance"] * lengths / F.size(tested) / s["n"]).alias("chance"), s["span"].alias("span")))
    order = F.sort_array(F.transform(weighed, lambda s: s["chance"]))
    bound = F.array_max(F.transform(order, lambda c, i: F.when(c <= FALSE_SHARE * (i + 1) / F.size(order), c).otherwise(F.lit(-1.0))))
    return F.array_distinct(F.transform(F.filter(weighed, lambda s: s["chance"] <= bound), lambda s: s["span"]))


def _with_spans(documents: DataFrame, columns: list[str]) -> DataFrame:
    """``row`` with the given columns, ``text`` (null as empty) and its ``spans`` in order."""
    text = F.col("text")
    frame = documents.select(F.struct(*columns).alias("row"), F.coalesce(text, F.lit("")).alias("text"))
    named = _found("assign", text, ASSIGN, F.contains(text, F.lit("=")) | F.contains(text, F.lit(":")), 1)
    frame = frame.withColumn("known", F.concat(
        F.filter(named, lambda s: F.length(s["value"]) >= 8), _found("access", text, ACCESS, F.contains(text, F.lit("AKIA"))), _found("hex", text, HEX, F.lit(True))))
    frame = frame.withColumn("strings", F.filter(_found("random", text, RANDOM, F.lit(True)), lambda s: ~F.exists(
        F.col("known"), lambda k: (k["start"] < s["end"]) & (s["start"] < k["end"]))))
    frame = frame.withColumn("tested", F.when(F.size("strings") > 0, _tested(F.col("strings"))))
    random = F.when(F.size("tested") > 0, _discoveries(F.col("tested"))).otherwise(F.array().cast(_SPANS))
    spans = F.transform(F.concat("known", random), lambda s: F.struct(s["start"].alias("start"), s["kind"].alias("kind"), s["end"].alias("end")))
    return frame.select("row", "text", F.sort_array(spans).alias("spans"))


def secrets(documents: DataFrame) -> DataFrame:
    """Secrets of each text: ``doc_id`` and ``spans`` (``kind``, ``start``, ``end`` in code points, end exclusive).

    Spans are ordered by start, then by kind as in ``KINDS``.  Assignments need a
    value of 8 or more characters, access keys 16, hex strings 32.  Random
    strings are only reported where they touch no known form.  Null and empty
    texts have no spans.
    """
    found = _with_spans(documents, ["doc_id"])
    names = F.array(*map(F.lit, KINDS))
    return found.select("row.doc_id", F.transform("spans", lambda s: F.struct(
        F.element_at(names, s["kind"] + 1).alias("kind"), s["start"].alias("start"), s["end"].alias("end"))).alias("spans"))


def redacted(documents: DataFrame) -> DataFrame:
    """``documents`` with every secret replaced by ``MARK``, in the same columns.

    ``n_chars`` follows where it is a column.  Other texts stay as they are, nulls too.
    """
    found = _with_spans(documents, documents.columns)

    def cut(done: Column, s: Column) -> Column:
        new = s["start"] >= done["at"]
        kept = F.concat(done["text"], F.substring(F.col("text"), done["at"] + 1, s["start"] - done["at"]), F.lit(MARK))
        return F.struct(F.greatest(done["at"], s["end"]).alias("at"), F.when(new, kept).otherwise(done["text"]).alias("text"))

    start = F.struct(F.lit(0).alias("at"), F.lit("").alias("text"))
    clean = F.aggregate("spans", start, cut, lambda done: F.concat(done["text"], F.substring(F.col("text"), done["at"] + 1, F.length("text"))))
    found = found.withColumn("clean", F.when(F.size("spans") > 0, clean))
    columns = {c: F.col(f"row.`{c}`") for c in documents.columns}
    columns["text"] = F.coalesce("clean", F.col("row.text"))
    if "n_chars" in columns:
        columns["n_chars"] = F.when(F.col("clean").isNotNull(), F.length("clean").cast(documents.schema["n_chars"].dataType)).otherwise(columns["n_chars"])
    return found.select(*(columns[c].alias(c) for c in documents.columns))
