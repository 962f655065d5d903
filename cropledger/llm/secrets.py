"""Secrets in texts: known key formats, and strings whose characters look random."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: Known formats, in the order in which spans that start together are listed: name, pattern, and the
#: group that must have a least length for a match to count. A match that is too short still hides what
#: starts inside it, so that length cannot be part of the pattern.
FORMATS = (
    ("assign", r"""(?i)(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", 2, 6),
    ("access", r"AKIA[A-Z0-9]{16,}", 0, 20),
    ("hex", r"[0-9a-f]{24,}", 0, 24),
)
CANDIDATE = r"[A-Za-z0-9+/_=-]{24,}"
WINDOW = 20
#: Windows of a candidate that are slid over in one piece, as reaching a character takes time that grows with its place.
PIECE = 256
#: Least entropy, in bits per character, of the most random window of a candidate, by its character
#: class. A candidate belongs to the first class whose pattern it matches as a whole.
CLASSES = (("hex digits", r"[0-9a-fA-F-]+", 3.1), ("one case and digits", r"[a-z0-9_-]+|[A-Z0-9_-]+", 3.5), ("mixed", r".+", 3.7))
#: Candidates without both letters and digits are words or numbers.
MIXED = r"(?=.*[0-9])(?=.*[A-Za-z])"
#: Harmless strings: identifiers in UUID form, placeholders, alphabets, paths and file names.
ALLOWED = (
    r"^[0-9a-fA-F]{8}(-[0-9a-fA-F]{4}){3}-[0-9a-fA-F]{12}$",
    r"(?i)example|sample|placeholder|changeme|dummy|xxxx|your[_-]",
    r"(?i)abcdefgh|0123456789|1234567890",
    # Possessive, as a repeated group that may give back characters overflows the stack on long strings.
    r"^[/]?([A-Za-z]++[/_=-]++)++[A-Za-z0-9]{0,12}$",
)


def _spans(text: Column, name: str, order: int, pattern: str, group: int, keep) -> Column:
    """Matches of ``pattern`` that ``keep`` accepts, as structs with start and end in code points.

    The parts between matches give the positions: both functions find the same matches from the left.
    """
    whole = F.regexp_extract_all(text, F.lit(pattern), F.lit(0))
    counted = F.regexp_extract_all(text, F.lit(pattern), F.lit(group)) if group else whole
    rows = F.arrays_zip(F.split(text, pattern, -1).alias("gap"), whole.alias("whole"), counted.alias("counted"))
    begin = F.struct(F.lit(0).alias("at"), F.array().cast("array<struct<start:int,rank:int,end:int,kind:string>>").alias("found"))

    def step(state: Column, row: Column) -> Column:
        start = state["at"] + F.length(row["gap"])
        end = start + F.length(row["whole"])
        span = F.struct(start.alias("start"), F.lit(order).alias("rank"), end.alias("end"), F.lit(name).alias("kind"))
        # The last gap has no match after it.
        found = F.when(F.coalesce(keep(row["counted"]), F.lit(False)), F.array_append(state["found"], span)).otherwise(state["found"])
        return F.struct(F.coalesce(end, F.lit(0)).alias("at"), found.alias("found"))

    return F.when(text.rlike(pattern), F.aggregate(rows, begin, step, lambda s: s["found"])).otherwise(begin["found"])


def highest_entropy(text: Column, window: int = WINDOW) -> Column:
    """The highest Shannon entropy of any ``window`` characters in a row, in bits per character.

    Sliding on by one character changes two counts, so only their terms of the sum of n * log2(n) are
    replaced. A shorter text is one window.
    """
    width = F.least(F.lit(window), F.length(text))

    def term(n: Column) -> Column:
        return F.when(n > 0, n * F.log2(n)).otherwise(0.0)

    def times(part: Column, sign: Column) -> Column:
        return F.length(part) - F.length(F.replace(part, sign, F.lit("")))

    first = F.substring(text, F.lit(1), width)
    signs = F.array_distinct(F.split(first, ""))
    begin = F.aggregate(signs, F.lit(0.0), lambda total, sign: total + F.when(sign != "", term(times(first, sign))).otherwise(0.0))

    def slide(state: Column, at: Column) -> Column:
        kept = F.substring(text, at, width - 1)
        leaving, coming = F.substring(text, at - 1, F.lit(1)), F.substring(text, at + width - 1, F.lit(1))
        out, into = times(kept, leaving), times(kept, coming)
        total = state["total"] - term(out + 1) + term(out) - term(into) + term(into + 1)
        return F.struct(total.alias("total"), F.least(state["least"], total).alias("least"))

    later = F.when(F.length(text) > width, F.sequence(F.lit(2), F.length(text) - width + 1)).otherwise(F.array().cast("array<int>"))
    least = F.aggregate(later, F.struct(begin.alias("total"), begin.alias("least")), slide, lambda s: s["least"])
    return F.log2(width) - least / width


def highest_entropy_in_pieces(text: Column, window: int = WINDOW) -> Column:
    """``highest_entropy`` of an ASCII string of any length.

    Pieces overlap by one character less than the window, so that every window lies in one of them.
    """
    starts = F.sequence(F.lit(0), F.greatest(F.length(text) - window, F.lit(0)), F.lit(PIECE))
    signs = text.cast("binary")
    pieces = F.transform(starts, lambda at: F.substring(signs, at + 1, F.lit(PIECE + window - 1)).cast("string"))
    return F.array_max(F.transform(pieces, lambda piece: highest_entropy(piece, window)))


def looks_random(text: Column) -> Column:
    """Whether a candidate string is random for its character class and not on the allow-list."""
    limit = F.coalesce(*[F.when(text.rlike(f"^({pattern})$"), F.lit(least)) for _, pattern, least in CLASSES])
    allowed = F.lit(False)
    for pattern in ALLOWED:
        allowed = allowed | text.rlike(pattern)
    return F.when(text.rlike(MIXED) & ~allowed, highest_entropy_in_pieces(text) >= limit).otherwise(False)


def _listed(spans: Column) -> Column:
    return F.array_join(F.transform(F.array_sort(spans), lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")


def find_secrets(docs: DataFrame) -> DataFrame:
    """Secrets in every row of ``docs`` (``doc_id``, ``text``).

    Returns ``doc_id``, the arrays ``known`` (spans in a known format) and ``random`` (other strings that
    look random), each span with ``start``, ``rank``, ``end`` and ``kind``. Positions count code points and ends are
    exclusive. A null or empty text has no spans. Repeated rows are returned as often as they occur.
    """
    text = F.coalesce(F.col("text"), F.lit(""))
    known = [_spans(text, name, i, pattern, group, lambda m, n=least: F.length(m) >= n) for i, (name, pattern, group, least) in enumerate(FORMATS)]
    found = docs.select("doc_id", F.concat(*known).alias("known"), _spans(text, "random", len(FORMATS), CANDIDATE, 0, looks_random).alias("random"))

    def apart(span: Column) -> Column:
        return ~F.exists("known", lambda k: (k["start"] < span["end"]) & (span["start"] < k["end"]))

    return found.select("doc_id", "known", F.filter("random", apart).alias("random"))


def _count(name: str) -> Column:
    return F.size(F.filter("known", lambda s: s["kind"] == name)).cast("bigint").alias(f"n_{name}")


def summarize_secrets(docs: DataFrame) -> DataFrame:
    """``find_secrets`` as one line per row: counts by known format, a digest of those spans, and all spans as text."""
    found = find_secrets(docs)
    counts = [_count(name) for name, *_ in FORMATS]
    return found.select(
        "doc_id", *counts, F.sha2(_listed(F.col("known")), 256).alias("base_sha256"), _listed(F.concat("known", "random")).alias("spans")
    )
