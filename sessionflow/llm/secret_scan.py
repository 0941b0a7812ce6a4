"""Secret scans: credentials by pattern, and high-entropy strings by character class.

Everything is expressed with built-in column functions. Patterns find assigned
passwords, access keys and long hexadecimal strings. Besides these, a window
slides over every long unbroken string that mixes letters and digits; the
window's Shannon entropy follows from character counts that each step updates
for the one character that enters and the one that leaves. A string is reported
if a window reaches the threshold of the string's character class, unless an
allow-list names it as harmless. What the patterns found is cut out before, and
a string that is harmless as a whole may still have a secret between / and =.
"""

from __future__ import annotations

from math import log2

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from sessionflow.llm.columns import free_name, quoted

#: Kind, pattern, group that must have a least length, that length.
PATTERNS = (
    ("assign", r"""(?i:password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", 1, 6),
    ("access", r"AKIA[A-Z0-9]{16,}", 0, 0),
    ("hex", r"[0-9a-f]{24,}", 0, 0),
)
ENTROPY = "entropy"
#: Unbroken strings of at least this length are candidates if they hold a letter and a digit.
WINDOW = 20
CANDIDATE = rf"[A-Za-z0-9+/_=-]{{{WINDOW},}}"
#: Least entropy in bits of a window of one character class; a window's maximum is log2(20) = 4.32.
CLASSES = (("^[0-9a-fA-F-]+$", 3.0), ("^[a-z0-9_-]+$", 3.7), ("^[A-Z0-9_-]+$", 3.7), ("^", 3.9))
#: Harmless strings that look random: UUIDs, paths and hyphenated words, and the rest of a published sample key.
#: No pattern here repeats a group: Java's matcher recurses for each repetition, and long texts would exhaust its stack.
ALLOWED = (
    r"^[0-9a-fA-F]{8}(-[0-9a-fA-F]{4}){3}-[0-9a-fA-F]{12}$",
    r"^(?=[A-Za-z0-9])(?!.*(?:\+|[A-Za-z][0-9]|[0-9][A-Za-z]|[0-9]{9})).*[/_=-][A-Za-z0-9]",
    r"^wJalrXUtnFEMI/K7MDENG/?$",
)
#: Marks of placeholders; they clear the part between / and = that has them, not what stands beside it.
HARMLESS = r"(?i:example|sample|placeholder|x{6}|0{8}|1234567)"
HARMLESS_PART = rf"(?<![^/=])[^/=]*{HARMLESS}[^/=]*"
PART = rf"[^/=]{{{WINDOW},}}"
CODES = 128


def bound(value: Column, body) -> Column:
    """``body(value)`` with ``value`` computed once, however often the body uses it."""
    return F.get(F.transform(F.array(value), body), F.lit(0))


def _sum(values: Column) -> Column:
    return F.aggregate(values, F.lit(0).cast("long"), lambda total, value: total + value)


def running_totals(values: Column, block: int = 256) -> Column:
    """For each element of an array of longs, the sum of those before it.

    Totals are built per block and the blocks joined at the end, since an array
    that grows by one element at a time would be copied each time.
    """

    def grown(items: Column, start: Column) -> Column:
        first = F.struct(start.alias("sum"), F.array().cast("array<bigint>").alias("seen"))
        return F.aggregate(items, first, lambda state, value: F.struct(
            (state["sum"] + value).alias("sum"), F.concat(state["seen"], F.array(state["sum"])).alias("seen")),
            lambda state: state["seen"])

    starts = F.sequence(F.lit(0), F.greatest(F.size(values) - 1, F.lit(0)), F.lit(block))
    blocks = F.transform(starts, lambda at: F.slice(values, at + 1, F.lit(block)))
    return bound(blocks, lambda blocks: F.flatten(F.zip_with(
        blocks, grown(F.transform(blocks, _sum), F.lit(0).cast("long")), grown)))


def pattern_spans(text: Column, pattern: str, kind: str, group: int = 0, least: int = 0, between: bool = False) -> Column:
    """The leftmost matches that do not overlap, as an array of (start, end, kind, found).

    With ``between``, the text around the matches instead, if there are any.

    Matches whose ``group`` is shorter than ``least`` are dropped after
    matching. Offsets count code points and ends are exclusive. Matches are
    marked with a control character that the patterns here never match.
    """
    mark = "\x01"
    marked = F.regexp_replace(F.translate(text, mark, "\x02"), f"({pattern})", f"{mark}$1{mark}")

    def spans(pieces: Column) -> Column:
        lengths = F.transform(pieces, lambda piece: F.length(piece).cast("long"))
        found = bound(running_totals(lengths), lambda totals: F.transform(
            F.sequence(F.lit(0 if between else 1), F.size(pieces) - 1, F.lit(2)), lambda i: F.struct(
                F.get(totals, i).alias("start"), (F.get(totals, i) + F.length(F.get(pieces, i))).alias("end"),
                F.lit(kind).alias("kind"), F.get(pieces, i).alias("found"))))
        if least:
            found = F.filter(found, lambda s: F.length(F.regexp_extract(s["found"], f"^{pattern}$", group)) >= least)
        return F.when(F.size(pieces) > 1, found).otherwise(F.array().cast(
            "array<struct<start:bigint,end:bigint,kind:string,found:string>>"))

    return bound(F.split(marked, mark), spans)


def _surplus() -> Column:
    """c * log2(c) for the counts c from 0 to the window's size."""
    return F.array(*(F.lit(c * log2(c) if c else 0.0) for c in range(WINDOW + 1)))


def window_entropy(found: Column) -> Column:
    """The highest Shannon entropy, in bits, of any window of 20 characters of an ASCII string.

    With counts c, a window's entropy is log2(20) - sum(c * log2(c)) / 20. Each
    step changes two counts and the sum by their differences.
    """

    def steps(codes: Column) -> Column:
        cost = _surplus()

        def moved(state: Column, at: Column) -> Column:
            enters, leaves = F.get(codes, at), F.coalesce(F.get(codes, at - WINDOW), F.lit(-1))
            had, lost = F.get(state["counts"], enters), F.get(state["counts"], leaves)
            change = F.when(enters == leaves, F.lit(0.0)).otherwise(
                F.get(cost, had + 1) - F.get(cost, had)
                + F.when(at >= WINDOW, F.get(cost, lost - 1) - F.get(cost, lost)).otherwise(F.lit(0.0)))
            counts = bound(F.struct(enters.alias("in"), leaves.alias("out")), lambda moves: F.transform(
                state["counts"], lambda c, code: c + (code == moves["in"]).cast("int")
                - (code == moves["out"]).cast("int")))
            return bound(state["total"] + change, lambda total: F.struct(
                counts.alias("counts"), total.alias("total"),
                F.when(at >= WINDOW - 1, F.least(state["least"], total)).otherwise(state["least"]).alias("least")))

        start = F.struct(F.array_repeat(F.lit(0), CODES).alias("counts"), F.lit(0.0).alias("total"),
                         F.lit(WINDOW * log2(WINDOW)).alias("least"))
        return F.aggregate(F.sequence(F.lit(0), F.size(codes) - 1), start, moved,
                           lambda state: F.lit(log2(WINDOW)) - state["least"] / WINDOW)

    return bound(F.transform(F.split(found, ""), F.ascii), steps)


def _looks_random(span: Column) -> Column:
    found = span["found"]
    threshold = F.when(F.lit(False), F.lit(0.0))
    for pattern, bits in CLASSES:
        threshold = threshold.when(found.rlike(pattern), F.lit(bits))
    allowed = ~found.rlike("[A-Za-z]") | ~found.rlike("[0-9]")
    for pattern in ALLOWED:
        allowed = allowed | found.rlike(pattern)
    return F.when(allowed, F.lit(False)).otherwise(window_entropy(found) >= threshold)


def _within(span: Column, pattern: str, between: bool = False) -> Column:
    """The matches of a pattern in a span's text, or what is between them, as spans of the whole text."""
    return F.transform(pattern_spans(span["found"], pattern, ENTROPY, between=between), lambda s: F.struct(
        (s["start"] + span["start"]).alias("start"), (s["end"] + span["start"]).alias("end"), s["kind"], s["found"]))


def _beside_placeholders(span: Column) -> Column:
    """What a span holds besides the parts with marks of placeholders, without the separator that follows such a part."""
    after = lambda s: (s["start"] > span["start"]).cast("int")
    return F.transform(_within(span, HARMLESS_PART, between=True), lambda s: F.struct(
        (s["start"] + after(s)).alias("start"), s["end"], s["kind"], F.substring(s["found"], after(s) + 1, F.lit(2**31 - 1)).alias("found")))


def _random_spans(candidates: Column) -> Column:
    """The random-looking strings among candidates without placeholders, or else among their parts."""
    clear = F.flatten(F.transform(candidates, lambda c: F.when(
        c["found"].rlike(HARMLESS), F.filter(_beside_placeholders(c), lambda s: F.length(s["found"]) >= WINDOW))
        .otherwise(F.array(c))))
    return F.flatten(F.transform(clear, lambda c: F.when(_looks_random(c), F.array(c)).when(
        c["found"].rlike("[/=]"), F.filter(_within(c, PART), _looks_random)).otherwise(F.slice(F.array(c), 1, 0))))


def _replaced(value: Column, spans: Column, by) -> Column:
    """``value`` with its ordered spans replaced by ``by(span, overlaps, end)``; ``end`` is where the spans before it end."""
    first = F.struct(F.lit(0).cast("long").alias("end"), F.lit("").alias("text"))
    return F.aggregate(spans, first, lambda state, s: F.struct(
        F.greatest(state["end"], s["end"]).alias("end"),
        F.concat(state["text"], F.when(s["start"] >= state["end"], F.substring(
            value, (state["end"] + 1).cast("int"), (s["start"] - state["end"]).cast("int"))).otherwise(F.lit("")),
            by(s, s["start"] < state["end"], state["end"])).alias("text")),
        lambda state: F.concat(state["text"], F.substring(value, (state["end"] + 1).cast("int"), F.lit(2**31 - 1))))


def _ranked(spans: Column, rank: int) -> Column:
    """Spans in the form that sorts by start, then by the kind's rank."""
    return F.transform(spans, lambda s: F.struct(s["start"], F.lit(rank).alias("rank"), s["end"], s["kind"]))


def _count(kind: str) -> Column:
    return F.size(F.filter("secrets", lambda s: s["kind"] == kind)).cast("long").alias(f"n_{kind}")


def find_secrets(documents: DataFrame, text: str = "text", into: str = "secrets") -> DataFrame:
    """Add the column ``into``: an array of (start, end, kind) of all secrets in each text.

    Kinds are ``assign``, ``access``, ``hex`` and ``entropy``; spans are in
    order of their start, then of the kinds as listed. Offsets count code
    points, ends are exclusive. High-entropy strings are sought in what the
    other kinds leave. Null and empty texts have no secrets. Other
    columns stay as they are; one already called ``into`` is replaced.
    """
    base, extra = free_name(documents, "base_spans"), free_name(documents, "entropy_spans")
    value = F.coalesce(F.col(quoted(text)), F.lit(""))
    kinds = [_ranked(pattern_spans(value, pattern, kind, group, least), rank)
             for rank, (kind, pattern, group, least) in enumerate(PATTERNS)]
    blank = lambda s, overlaps, end: F.repeat(F.lit(" "), F.greatest(
        s["end"] - F.when(overlaps, end).otherwise(s["start"]), F.lit(0)).cast("int"))
    left = F.when(F.size(base) > 0, _replaced(value, F.array_sort(F.col(base)), blank)).otherwise(value)
    found = documents.withColumn(base, F.concat(*kinds)).withColumn(
        extra, _ranked(_random_spans(pattern_spans(left, CANDIDATE, ENTROPY)), len(PATTERNS)))
    spans = F.transform(F.array_sort(F.concat(F.col(base), F.col(extra))),
                        lambda s: F.struct(s["start"], s["end"], s["kind"]))
    return found.withColumn(into, spans).drop(base, extra)


def redact_secrets(documents: DataFrame, text: str = "text") -> DataFrame:
    """Replace every secret by ``[KIND]``; all other text, rows and columns stay.

    Spans that overlap are replaced together, under the kind of the first.
    """
    spans = free_name(documents, "secrets")
    value = F.col(quoted(text))
    parts = _replaced(value, F.col(spans), lambda s, overlaps, end: F.when(overlaps, F.lit("")).otherwise(
        F.concat(F.lit("["), F.upper(s["kind"]), F.lit("]"))))
    return (find_secrets(documents, text, spans)
            .withColumn(text, F.when(F.size(spans) > 0, parts).otherwise(value)).drop(spans))


def _listed(spans: Column) -> Column:
    return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")


def secret_report(documents: DataFrame) -> DataFrame:
    """Per document: secrets of each pattern kind, a digest of their spans, and all spans in writing."""
    found = find_secrets(documents.select("doc_id", "text"))
    base = F.filter("secrets", lambda s: s["kind"] != ENTROPY)
    return found.select("doc_id", *(_count(kind) for kind, *_ in PATTERNS), F.sha2(_listed(base), 256).alias("base_sha256"),
                        _listed(F.col("secrets")).alias("spans"))
