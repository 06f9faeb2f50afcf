"""URL filters: a curated rule list, and association rules mined from the URLs that it decides."""

from __future__ import annotations

from pyspark.ml.fpm import FPGrowth
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from wardstat.session import shared_dir

#: Verdict, host and path of each curated rule.
RULES = [("block", "net", "/"), ("allow", "example.net", "/en/"), ("block", "example.com", "/de/"), ("allow", "org", "/fr/")]
VERDICTS = ("allow", "block")


def host_and_path(url: str = "url") -> tuple[Column, Column]:
    """The host in lower case and the path; both empty if there is no ``://``."""
    start = F.instr(F.col(url), "://")
    rest = F.when(start > 0, F.substring(F.col(url), start + 3, F.length(url))).otherwise("")
    upper, lower = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"
    return F.translate(F.regexp_extract(rest, "^[^/?#]*", 0), upper, lower), F.regexp_extract(rest, "^[^/?#]*([^?#]*)", 1)


def curated_rule(rules: list[tuple[str, str, str]] = RULES) -> Column:
    """The longest rule that fits ``host``, or a domain above it, and the start of ``path``; NULL if none does."""
    ordered = sorted(rules, key=lambda r: (-len(r[1] + r[2]), r))
    each = F.array(*[F.struct(F.lit(v).alias("verdict"), F.lit(h).alias("host"), F.lit(p).alias("path")) for v, h, p in ordered])
    fits = lambda r: F.endswith(F.concat(F.lit("."), F.col("host")), F.concat(F.lit("."), r["host"])) & F.startswith(F.col("path"), r["path"])
    return F.get(F.filter(each, fits), F.lit(0))


def url_tokens(url: str = "url") -> Column:
    """Distinct parts of a URL: host labels, path segments and query keys, each with its kind; digits become 0."""
    kind = lambda parts, name: F.transform(F.filter(parts, lambda p: p != ""), lambda p: F.concat(F.lit(f"{name}:"), F.regexp_replace(p, "[0-9]+", "0")))
    query = F.regexp_extract_all(F.col(url), F.lit("[?&]([^=&#]+)"), F.lit(1))
    return F.array_distinct(F.concat(kind(F.split("host", r"\."), "host"), kind(F.split("path", "/"), "path"), kind(F.coalesce(query, F.array()), "query")))


def token_groups(labelled: DataFrame, support: float = 0.002) -> DataFrame:
    """Tokens that stand in exactly the same rows of ``labelled`` (url, tokens) share one item: token, item.

    Whatever holds for one of them holds for all, so rules need to tell only items
    apart, not the many combinations of the tokens within one. Tokens of less than ``support`` of the
    rows can't be in a rule and are left out, which leaves 1 / ``support`` times the tokens of an average URL at most.
    """
    row = F.xxhash64("url").cast("decimal(20,0)")
    each = labelled.select(F.explode("tokens").alias("token"), row.alias("row")).groupBy("token").agg(F.count("row").alias("rows"), F.sum("row").alias("which"))
    groups = each.filter(F.col("rows") >= support * labelled.count()).groupBy("rows", "which").agg(F.array_sort(F.collect_list("token")).alias("group"))
    return groups.select(F.explode("group").alias("token"), F.array_join("group", "|").alias("item"))


def with_items(urls: DataFrame, groups: DataFrame) -> DataFrame:
    """Replace the tokens of each row of ``urls`` (url, tokens and others) by the items that they belong to."""
    others = [c for c in urls.columns if c not in ("url", "tokens")]
    items = urls.withColumn("token", F.explode_outer("tokens")).join(F.broadcast(groups), "token", "left")
    return items.groupBy("url", *others).agg(F.collect_set("item").alias("tokens"))


def mine_rules(labelled: DataFrame, support: float = 0.002, confidence: float = 0.9) -> DataFrame:
    """Rules (tokens, verdict, confidence, support) from ``labelled`` (tokens, verdict).

    FP-growth finds the token combinations that occur with a verdict in at least
    ``support`` of the rows. A rule stays if its verdict holds for ``confidence``
    of the rows with its tokens. An empty table gives no rules.
    """
    items = labelled.select(F.array_append("tokens", F.concat(F.lit("verdict:"), "verdict")).alias("items"))
    model = FPGrowth(itemsCol="items", minSupport=support, minConfidence=confidence).fit(items)
    verdict = F.array_join("consequent", "")
    return model.associationRules.filter(verdict.startswith("verdict:")).select(
        F.col("antecedent").alias("tokens"), F.substring(verdict, 9, 99).alias("verdict"), "confidence", "support"
    )


def match_rules(urls: DataFrame, rules: DataFrame) -> DataFrame:
    """The best rule for each row of ``urls`` (url, tokens) that any rule fits: url, mined.

    The index lists each rule under one of its tokens, that which the fewest
    rules have. Only URLs with this token are held against the rule's other
    tokens. The most confident rule wins, then the best supported, then the longest.
    """
    numbered = rules.withColumn("rule", F.array_join(F.array_sort("tokens"), " "))
    entries = numbered.select("rule", F.explode("tokens").alias("token"))
    rare = entries.join(entries.groupBy("token").count(), "token").groupBy("rule").agg(F.min_by("token", F.struct("count", "token")).alias("token"))
    index = numbered.join(rare, "rule").withColumnRenamed("tokens", "needed")
    candidates = urls.withColumn("token", F.explode("tokens")).join(index, "token")
    fitting = candidates.filter(F.size(F.array_except("needed", "tokens")) == 0)
    best = F.max(F.struct("confidence", "support", F.size("needed").alias("size"), "verdict", "rule"))
    return fitting.groupBy("url").agg(best.alias("mined"))


def judge(pages: DataFrame, rules: list[tuple[str, str, str]] = RULES, support: float = 0.002, confidence: float = 0.9) -> DataFrame:
    """Add host, path, rule, verdict and mined_rule to each page by its ``url``.

    The curated rule decides where one fits. The URLs that it decides are the
    labels from which association rules are mined, and these judge the others;
    a URL that no rule of either kind fits is allowed. Each different URL is judged once,
    however many pages share it. Tokens that always come together in the labels count as one (``a|b``), so
    that long URLs of one template don't give a rule for each combination of their parts.
    Input columns of the same names are replaced.
    """
    host, path = host_and_path()
    new = ["host", "path", "rule", "verdict", "mined_rule"]
    urls = pages.select("url").distinct().withColumns({"host": host, "path": path}).withColumn("curated", curated_rule(rules))
    tokens = urls.withColumn("tokens", url_tokens())
    labelled = tokens.filter("curated IS NOT NULL").select("url", "tokens", "curated.verdict")
    shared_dir(pages.sparkSession)
    groups = token_groups(labelled, support).checkpoint()
    mined = mine_rules(with_items(labelled, groups), support, confidence)
    matched = match_rules(with_items(tokens.filter("curated IS NULL AND url IS NOT NULL").select("url", "tokens"), groups), mined)
    judged = urls.join(matched, "url", "left").select(
        F.col("url").alias("_url"),
        "host",
        "path",
        F.concat("curated.host", "curated.path").alias("rule"),
        F.coalesce("curated.verdict", "mined.verdict", F.lit("allow")).alias("verdict"),
        F.col("mined.rule").alias("mined_rule"),
    )
    kept = pages.drop(*new)
    return kept.join(judged, kept["url"].eqNullSafe(judged["_url"])).drop("_url")
