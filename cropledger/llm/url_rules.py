"""URL filter: listed rules first, then association rules mined from labelled URLs."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.ml.fpm import FPGrowth
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cropledger.llm.storage import stored

ALLOW, BLOCK = "allow", "block"
#: Least share of labelled URLs, and number of them, that hold a rule's tokens and are blocked.
MIN_SUPPORT, MIN_COUNT = 0.002, 20
#: Least share of blocked URLs among the labelled ones that hold a rule's tokens.
MIN_CONFIDENCE = 0.8
#: The mark of a blocked URL among its tokens. Tokens have letters and digits only, so none equals it.
BLOCKED = "#blocked"


@dataclass(frozen=True)
class ListedRule:
    """A verdict for a host, its subdomains, and paths that start with ``path``."""

    host: str
    path: str
    verdict: str


#: The site list that decides before any mined rule.
SITE_LIST = (
    ListedRule("org", "/", ALLOW),
    ListedRule("example.org", "/es/", BLOCK),
    ListedRule("example.org", "/en/1", BLOCK),
    ListedRule("com", "/fr/", ALLOW),
    ListedRule("com", "/de/", BLOCK),
)


def host_and_path(url: Column) -> tuple[Column, Column]:
    """What follows the first ``://``: the host with A-Z lower-cased, and the path up to a query or fragment."""
    rest = F.regexp_extract(F.coalesce(url, F.lit("")), r"(?s)^.*?://(.*)$", 1)
    host = F.regexp_extract(rest, r"^[^/?#]*", 0)
    path = F.regexp_extract(rest, r"^[^/?#]*([^?#]*)", 1)
    return F.translate(host, "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"), path


def listed_rule(rules: tuple[ListedRule, ...], result) -> Column:
    """``result`` of the longest rule that fits the columns ``host`` and ``path``; null if none does."""
    longest = sorted(rules, key=lambda r: (-len(r.host + r.path), r.host, r.path))
    fits = [
        F.when(((F.col("host") == r.host) | F.col("host").endswith("." + r.host)) & F.col("path").startswith(r.path), F.lit(result(r)))
        for r in longest
    ]
    return F.coalesce(*fits, F.lit(None).cast("string"))


def url_tokens(url: str = "url") -> Column:
    """Distinct lower-case words and numbers-with-letters of a URL; bare numbers are left out."""
    parts = F.split(F.lower(F.coalesce(F.col(url), F.lit(""))), "[^a-z0-9]+")
    return F.array_distinct(F.filter(parts, lambda t: t.rlike("[a-z]")))


def mine_rules(
    labelled: DataFrame, min_support: float = MIN_SUPPORT, min_count: int = MIN_COUNT, min_confidence: float = MIN_CONFIDENCE
) -> DataFrame:
    """Token combinations that go with blocked URLs: ``rule`` (sorted tokens) and ``confidence``.

    ``labelled`` has ``url`` and ``blocked`` (boolean; null counts as unlabelled). A combination that
    holds another rule's tokens adds nothing and is left out.
    """
    known = labelled.where("blocked is not null and url is not null")
    baskets = known.select(F.concat(url_tokens(), F.when(F.col("blocked"), F.array(F.lit(BLOCKED))).otherwise(F.array())).alias("items"))
    baskets = stored(baskets, "labelled_urls")
    total = baskets.count()
    model = FPGrowth(itemsCol="items", minSupport=min_support, minConfidence=min_confidence).fit(baskets)
    rules = stored(
        model.associationRules.where((F.col("consequent") == F.array(F.lit(BLOCKED))) & (F.col("support") * total >= min_count - 0.5))
        .select(F.array_sort("antecedent").alias("rule"), "confidence"),
        "url_rules",
    )
    token = rules.select(F.explode("rule").alias("token"), F.col("rule").alias("short"))
    longer = rules.select("rule", F.explode("rule").alias("token")).join(token, "token").where("size(short) < size(rule)")
    held = longer.groupBy("rule", "short").count().where("count = size(short)").select("rule").distinct()
    return rules.join(held, "rule", "left_anti")


def matching_urls(pages: DataFrame, rules: DataFrame) -> DataFrame:
    """Distinct ``url`` values that hold all tokens of some rule, through an index from token to rules."""
    index = stored(rules.select("rule", F.explode("rule").alias("token")), "url_rule_index")
    hits = pages.select("url", F.explode(url_tokens()).alias("token")).join(index, "token").distinct()
    return hits.groupBy("url", "rule").count().where("count = size(rule)").select("url").distinct()


def judge_urls(pages: DataFrame, labelled: DataFrame, listed: tuple[ListedRule, ...] = SITE_LIST) -> DataFrame:
    """A verdict for every row of ``pages`` (``page_id``, ``url``).

    Returns ``page_id``, ``host``, ``path``, ``rule`` (host and path of the longest listed rule that fits,
    or null) and ``verdict``: that rule's, else ``block`` if a mined rule matches, else ``allow``. A null
    URL or one without ``://`` has an empty host and path; a null one is allowed. Repeated rows are
    judged alike. Without labelled URLs there are no mined rules.
    """
    host, path = host_and_path(F.col("url"))
    matched = matching_urls(pages, mine_rules(labelled)).withColumn("matched", F.lit(True))
    verdict = F.coalesce(listed_rule(listed, lambda r: r.verdict), F.when(F.col("matched"), BLOCK), F.lit(ALLOW))
    rows = pages.select("page_id", "url", host.alias("host"), path.alias("path")).join(stored(matched, "matching_urls"), "url", "left")
    return rows.select("page_id", "host", "path", listed_rule(listed, lambda r: r.host + r.path).alias("rule"), verdict.alias("verdict"))


def page_labels(pages: DataFrame, labels: DataFrame) -> DataFrame:
    """``url`` and ``blocked`` of the pages whose document is labelled.

    The last number in a page's path is the id of the document that it shows. A document of low quality
    or with toxic text is one to block.
    """
    number = F.regexp_extract(host_and_path(F.col("url"))[1], r"(\d{1,18})[^\d]*$", 1)
    shown = pages.select("url", number.try_cast("bigint").alias("doc_id"))
    bad = (F.col("quality") == 0) | (F.col("toxic") == 1)
    return shown.join(labels.select("doc_id", bad.alias("blocked")), "doc_id").select("url", "blocked")
