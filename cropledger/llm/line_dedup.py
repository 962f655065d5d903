"""Repeated lines across documents, found by an exact set-similarity join."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from cropledger.llm.storage import stored

SHINGLE_WORDS = 5
SIMILARITY = 0.8
#: Tokens are ranked by how often their hash bucket occurs; the table of buckets is this long at any scale.
BUCKETS = 1 << 16
#: Pages of 32,768 bits in the filters that spare rows without a partner a shuffle: 4 MB each, at any scale.
FILTER_PAGES = 1 << 10
PAGE_BITS = 1 << 15
LINE = ("doc_id", "line_no")


def lines_of(docs: DataFrame) -> DataFrame:
    """``doc_id``, ``line_no`` (from 0) and ``line`` of every line."""
    # The plain form would split every text twice, the first time to see whether it has lines at all.
    return docs.select("doc_id", F.posexplode_outer(F.split("text", "\n", -1)).alias("line_no", "line")).where("line is not null")


def once(value: Column, use: Callable[[Column], Column]) -> Column:
    """``use(value)`` with ``value`` worked out once per row, also where ``use`` needs it inside a loop over an array."""
    return F.get(F.transform(F.array(value), use), F.lit(0))


def word_hashes(line: Column) -> Column:
    """A hash of every word of a line, without case."""
    # Splitting at single spaces is far cheaper than at a pattern, and few lines hold other white space.
    spaced = F.when(line.rlike(r"[\t-\r]"), F.regexp_replace(line, r"[\t-\r]", " ")).otherwise(line)
    return F.transform(F.array_remove(F.split(F.lower(spaced), " "), ""), lambda word: F.xxhash64(word))


def line_tokens(line: Column) -> Column:
    """Distinct hashed five-word shingles of a line, without case.

    A line of one to four words is one shingle; a line without words has none.
    """

    def shingles(words: Column) -> Column:
        firsts = F.slice(words, 1, F.greatest(F.size(words) - SHINGLE_WORDS + 1, F.lit(0)))
        runs = F.transform(firsts, lambda word, i: F.xxhash64(word, *[F.get(words, i + k) for k in range(1, SHINGLE_WORDS)]))
        whole = F.when(F.size(words) > 0, F.array(F.xxhash64(words))).otherwise(F.array().cast("array<bigint>"))
        return F.when(F.size(words) >= SHINGLE_WORDS, F.array_distinct(runs)).otherwise(whole)

    return once(word_hashes(line), shingles)


def _bucket(token: Column) -> Column:
    return token.bitwiseAND(BUCKETS - 1).cast("int")


def bucket_ranks(lines: DataFrame) -> Column:
    """A constant array with one number per bucket: how common its tokens are over all lines, as a power of two."""
    # One row per shingle lets Spark compile the hashing, which it does not do for functions over arrays.
    words = lines.select(word_hashes(F.col("line")).alias("words"))
    starts = words.select("words", F.explode_outer(F.sequence(F.lit(0), F.greatest(F.size("words") - SHINGLE_WORDS, F.lit(0)))).alias("i"))
    run = F.xxhash64(*[F.get("words", F.col("i") + k) for k in range(SHINGLE_WORDS)])
    token = F.when(F.size("words") >= SHINGLE_WORDS, run).otherwise(F.xxhash64("words"))
    counts = starts.groupBy(_bucket(token).alias("bucket")).count().collect()
    ranks = ["0"] * BUCKETS
    for row in counts:
        ranks[row["bucket"]] = str(row["count"].bit_length())
    return F.split(F.lit(",".join(ranks)), ",").cast("array<bigint>")


def rarest_first(tokens: Column, ranks: Column) -> Column:
    """Tokens in one global order in which rare buckets come first.

    The rank takes the place of a token's lowest bits, in front, so that plain numbers are sorted. Tokens that
    become equal this way only add candidates.
    """
    def ranked(token: Column) -> Column:
        rank = F.get(ranks, _bucket(token))
        return F.shiftleft(rank, 57).bitwiseOR(F.shiftrightunsigned(token, 7))

    return F.sort_array(F.transform(tokens, ranked))


def marked(rows: DataFrame, hashed: Column, wanted: DataFrame) -> DataFrame:
    """``row`` (all columns of ``rows``) and ``maybe``: false only if ``hashed`` is not among the hashes in column ``hash`` of ``wanted``.

    Numbers that fall on a marked bit by chance are true as well, so an exact join has to follow.
    """
    bits = FILTER_PAGES * PAGE_BITS
    marks = wanted.select(F.pmod("hash", F.lit(bits)).alias("slot"))
    pages = marks.groupBy(F.expr(f"slot div {PAGE_BITS}").alias("page")).agg(F.bitmap_construct_agg(F.col("slot") % PAGE_BITS).alias("bits"))
    slot = F.pmod(hashed, F.lit(bits))
    places = rows.select(F.struct(*[rows[c] for c in rows.columns]).alias("row"), F.floor(slot / PAGE_BITS).alias("page"), (slot % PAGE_BITS).cast("int").alias("bit"))
    # An array of numbers is read in place, while a binary page would be copied for every row. The first of eight bytes is the highest.
    eight = F.transform(F.sequence(F.lit(1), F.lit(PAGE_BITS // 8), F.lit(8)), lambda i: F.conv(F.hex(F.substring("bits", i, F.lit(8))), 16, -10).cast("bigint"))
    pages = pages.select("page", eight.alias("bits"))
    maybe = F.coalesce(F.getbit(F.get("bits", F.shiftright("bit", 6)), (F.col("bit") % 64).bitwiseXOR(56)) == 1, F.lit(False))
    return places.join(F.broadcast(pages), "page", "left").select("row", maybe.alias("maybe"))


def maybe_in(rows: DataFrame, hashed: Column, wanted: DataFrame) -> DataFrame:
    """The ``rows`` whose ``hashed`` number may be among the hashes in column ``hash`` of ``wanted``; no wanted row is lost."""
    return marked(rows, hashed, wanted).where("maybe").select("row.*")


def distinct_lines(docs: DataFrame) -> DataFrame:
    """One row per distinct line text with a word.

    ``key`` (hash of the text), the place of its first occurrence, ``copies``, ``n`` (tokens) and
    ``prefix``: so many of its rarest tokens that every line similar enough shares one of them.
    """
    lines = lines_of(docs).where(F.col("line").rlike(r"[^ \t-\r]"))
    ordered = rarest_first(line_tokens(F.col("line")), bucket_ranks(lines))
    rows = lines.select(F.unhex(F.md5("line")).alias("key"), *LINE, ordered.alias("tokens"))
    prefix = F.slice("tokens", 1, F.size("tokens") - F.ceil(F.size("tokens") * SIMILARITY - 1e-9).cast("int") + 1)
    rows = rows.select("key", *LINE, F.size("tokens").alias("n"), prefix.alias("prefix"))
    grouped = rows.groupBy("key").agg(F.min(F.struct(*LINE)).alias("at"), F.count("*").alias("copies"), F.first("n").alias("n"), F.first("prefix").alias("prefix"))
    return grouped.select("key", "at.*", "copies", "n", "prefix")


def _may_match(a: str, b: str) -> Column:
    """Length and positional filters for two lines that share a token at ``pos`` of either order.

    They hold for the first token that a similar pair shares, so no such pair is lost.
    """
    n, m = F.col(f"{a}.n"), F.col(f"{b}.n")
    needed = F.ceil((n + m) * (SIMILARITY / (1 + SIMILARITY)) - 1e-9)
    return (F.least(n, m) >= F.greatest(n, m) * SIMILARITY - 1e-9) & (F.least(n - F.col(f"{a}.pos"), m - F.col(f"{b}.pos")) >= needed)


def likely_pairs(matches: DataFrame) -> DataFrame:
    """Places ``line`` and ``other`` of the pairs that share enough prefix tokens to be similar.

    ``matches`` has a row for every prefix token that two lines share; a pair with a row marked ``compared`` is left out.
    Tokens stand in one order in all lines, so what two lines share beyond these rows lies behind the last of them in
    both, and behind the prefix of one of them.
    """
    near = matches.where(F.least("line.n", "other.n") >= F.greatest("line.n", "other.n") * SIMILARITY - 1e-9)
    ends = [f(f"{side}.pos").alias(f"{end}_{side}") for side in ("line", "other") for end, f in (("first", F.min), ("last", F.max))]
    keys = [F.col(f"{side}.{c}").alias(f"{c}_{side}") for side in ("line", "other") for c in ("at", "n")]
    pairs = near.groupBy(*keys).agg(F.count("*").alias("shared"), F.max("compared").alias("compared"), *ends).where("not compared")
    n, m = F.col("n_line"), F.col("n_other")
    needed = F.ceil((n + m) * (SIMILARITY / (1 + SIMILARITY)) - 1e-9)
    in_order = F.least(n - F.col("first_line"), m - F.col("first_other"))
    behind_last = F.col("shared") + F.least(n - F.col("last_line"), m - F.col("last_other")) - 1
    behind_prefix = F.col("shared") + F.ceil(F.greatest(n, m) * SIMILARITY - 1e-9) - 1
    return pairs.where(F.least(in_order, behind_last, behind_prefix) >= needed).select(F.col("at_line").alias("line"), F.col("at_other").alias("other"))


def token_sets(docs: DataFrame, pairs: DataFrame) -> DataFrame:
    """``at`` and ``tokens`` of the lines that stand on either side of ``pairs``."""
    needed = pairs.select(F.explode(F.array("line", "other")).alias("at")).distinct()
    docs = maybe_in(docs.select("doc_id", "text"), F.xxhash64("doc_id"), needed.select(F.xxhash64("at.doc_id").alias("hash")))
    texts = lines_of(docs).select(F.struct(*LINE).alias("at"), "line")
    texts = maybe_in(texts, F.xxhash64("at"), needed.select(F.xxhash64("at").alias("hash")))
    return stored(texts.join(needed, "at").select("at", line_tokens(F.col("line")).alias("tokens")), "line_tokens")


def similar_lines(pairs: DataFrame, sets: DataFrame) -> DataFrame:
    """Places ``line`` of the pairs (``line``, ``other``) whose token sets reach the Jaccard similarity.

    Token sets are by far the largest rows here, so only those of lines on the right side of a pair are moved.
    """
    both = pairs = stored(pairs.distinct(), "line_pairs")
    for side, tokens in (("line", "a"), ("other", "b")):
        needed = maybe_in(sets, F.xxhash64("at"), pairs.select(F.xxhash64(side).alias("hash")))
        both = both.join(needed.withColumnsRenamed({"at": side, "tokens": tokens}), side)
    common = F.size(F.array_intersect("a", "b"))
    return both.where(common >= (F.size("a") + F.size("b") - common) * SIMILARITY - 1e-9).select("line").distinct()


def similar_to_earlier(docs: DataFrame, distinct: DataFrame) -> DataFrame:
    """Places (``line``) of distinct lines with an earlier similar line.

    Lines that share a prefix token are first compared with the earliest line of that token, which
    settles most of a large group of near copies with one comparison each. Only lines left over are
    compared with all earlier ones.
    """
    entries = distinct.select(F.posexplode("prefix").alias("pos", "token"), F.struct(*LINE).alias("at"), "n")
    entries = entries.select("token", F.struct("at", "n", "pos").alias("line"))
    # Most tokens stand in one line only. Counting them moves bare numbers; places follow for the shared ones.
    common = stored(entries.groupBy("token").count().where("count > 1").select(F.col("token").alias("hash")), "common_tokens")
    alike = Window.partitionBy("token")
    places = maybe_in(entries, F.col("token"), common).select("*", F.min("line").over(alike).alias("first"), F.count("*").over(alike).alias("lines"))
    shared = stored(places.where("lines > 1").drop("lines"), "shared_tokens")

    later = shared.where("line.at > first.at")
    pairs = stored(later.where(_may_match("line", "first")).select("line.at", "first.at").toDF("line", "other").distinct(), "first_pairs")
    near_first = stored(similar_lines(pairs, token_sets(docs, pairs)), "near_first")
    left = later.select("token", "line", "first").join(near_first.select(F.col("line").alias("done")), F.col("line.at") == F.col("done"), "left_anti")
    # The earliest lines take part again, so that every token that two lines share is counted.
    others = shared.select("token", F.col("line").alias("other"))
    matches = left.join(others, "token").where("other.at < line.at")
    compared = (F.col("other.at") == F.col("first.at")) & _may_match("line", "first")
    rest = stored(likely_pairs(matches.select("line", "other", compared.alias("compared"))), "other_pairs")
    return near_first.unionByName(similar_lines(rest, token_sets(docs, rest)))


def repeated_lines(docs: DataFrame) -> DataFrame:
    """Every later occurrence of a line: ``doc_id`` and ``line_no`` (from 0).

    A line repeats an earlier one, in the order of document and line number, if their sets of five-word
    shingles have a Jaccard similarity of 0.8 or more. A line of one to four words is a single shingle, so it
    repeats lines of the same words. Lines without words part paragraphs and are never repeats.
    """
    distinct = stored(distinct_lines(docs), "distinct_lines")
    similar = similar_to_earlier(docs, distinct).withColumn("similar", F.lit(True))
    found = distinct.select("key", "copies", F.struct(*LINE).alias("line")).join(similar, "line", "left").where("similar or copies > 1")
    found = stored(found.select("key", F.when(F.col("similar"), None).otherwise(F.col("line")).alias("kept")), "repeated_texts")
    places = lines_of(docs).select(*LINE, F.unhex(F.md5("line")).alias("key"))
    return places.join(found, "key").where(F.col("kept").isNull() | (F.struct(*LINE) != F.col("kept"))).select(*LINE)


def dedup_lines(docs: DataFrame) -> DataFrame:
    """``docs`` with its columns, its texts without the lines that ``repeated_lines`` lists.

    A text may become empty; its row stays. Null texts stay null. Rows with equal ids lose the same line numbers,
    and rows without an id lose none.
    """
    dropped = stored(repeated_lines(docs).groupBy("doc_id").agg(F.collect_set("line_no").alias("lines")), "dropped_lines")

    def kept(lines: Column) -> Column:
        left = F.array_except(F.sequence(F.lit(0), F.size(lines) - 1), F.col("dropped"))
        return F.array_join(F.transform(left, lambda i: F.get(lines, i)), "\n")

    # Texts that lose no line stay where they are; only the others are moved to their line numbers.
    rows = marked(docs, F.xxhash64("doc_id"), dropped.select(F.xxhash64("doc_id").alias("hash")))
    cut = rows.where("maybe").select("row", "row.doc_id").join(dropped.withColumnRenamed("lines", "dropped"), "doc_id", "left")
    text = F.when(F.col("dropped").isNull(), F.col("row.text")).otherwise(once(F.split("row.text", "\n", -1), kept))
    cut = cut.select(*[(text if c == "text" else F.col("row")[c]).alias(c) for c in docs.columns])
    return rows.where("not maybe").select("row.*").unionByName(cut)


def line_report(docs: DataFrame) -> DataFrame:
    """Per document with an id: ``doc_id``, ``n_lines``, ``n_dropped`` and the sorted line numbers ``dropped``."""
    dropped = repeated_lines(docs).groupBy("doc_id").agg(F.array_sort(F.collect_set("line_no")).alias("dropped"))
    sizes = docs.select("doc_id", F.coalesce(F.size(F.split("text", "\n", -1)), F.lit(0)).alias("n_lines"))
    rows = sizes.join(stored(dropped, "dropped_lines"), "doc_id", "left")
    return rows.select("doc_id", "n_lines", F.coalesce(F.size("dropped"), F.lit(0)).alias("n_dropped"), F.coalesce("dropped", F.array().cast("array<int>")).alias("dropped"))
