"""URL filtering by curated rules and by association rules learnt from labels.

Curated rules name a host and a path; the longest that fits decides.  Other
URLs are judged by URL tokens that mostly occur in bad labelled URLs, and by
combinations of tokens that FP-growth finds frequent among them.  Learnt rules are
matched by an inverted index: tokens lead to rules, and a rule fits a URL that
holds all its tokens.
"""

from __future__ import annotations

from pyspark.ml.fpm import FPGrowth
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from starloom.llm.storage import stored
from starloom.llm.text import LOWER, UPPER

BAD = "!bad"  # cannot be a URL token, which has letters and digits only


def host_of(url: Column) -> Column:
    """Between ``://`` and the next ``/``, ``?`` or ``#``, A-Z lower-cased; empty without ``://``."""
    return F.translate(F.coalesce(F.regexp_extract(url, r"(?s)^.*?://([^/?#]*)", 1), F.lit("")), UPPER, LOWER)


def path_of(url: Column) -> Column:
    """From behind the host up to ``?`` or ``#``."""
    return F.coalesce(F.regexp_extract(url, r"(?s)^.*?://[^/?#]*([^?#]*)", 1), F.lit(""))


def tokens_of(url: Column) -> Column:
    """Distinct runs of letters and digits of the URL's host and path, lower-cased."""
    words = F.split(F.lower(F.concat_ws("/", host_of(url), path_of(url))), r"[^\p{L}\p{N}]+")
    return F.array_distinct(F.filter(words, lambda w: w != ""))


def curated_verdicts(urls: DataFrame, rules: DataFrame) -> DataFrame:
    """``(host, path, rule, verdict)`` of the longest of ``rules(host, path, verdict)`` that fits each distinct host and path.

    A rule fits its host and that host's subdomains, if the path starts with
    the rule's.  Among rules of equal length the longer host wins, then "allow".
    """
    labels = F.split("host", r"\.")
    suffix = F.explode(F.transform(F.sequence(F.lit(1), F.size(labels)), lambda i: F.array_join(F.slice(labels, i, F.size(labels)), ".")))
    wanted = rules.select(F.col("host").alias("suffix"), F.col("path").alias("start"), F.col("verdict").alias("says"))
    return (
        urls.select("host", "path").distinct().select("host", "path", suffix.alias("suffix"))
        .join(wanted, "suffix")
        .where(F.startswith("path", "start"))
        .groupBy("host", "path")
        .agg(
            F.max_by(
                F.struct(F.concat("suffix", "start").alias("rule"), F.col("says").alias("verdict")),
                F.struct(F.length("suffix") + F.length("start"), F.length("suffix"), F.col("says") == "allow"),
            ).alias("best")
        )
        .select("host", "path", "best.rule", "best.verdict")
    )


def _merged_tokens(urls: DataFrame) -> DataFrame:
    """``(item, tokens)``: tokens that stand in exactly the same URLs, under the name of the first.

    A URL template of k fixed tokens would otherwise give 2**k combinations that say the same.  Tokens of
    all URLs, and those of bad URLs alone, are left out: no combination gains by them.
    """
    held = urls.select(F.explode("tokens").alias("token"), "url", "bad")
    places = [F.sum(F.xxhash64(F.lit(seed), "url", "bad").cast("decimal(38,0)")).alias(f"s{seed}") for seed in (1, 2)]
    kinds = held.groupBy("token").agg(F.count("*").alias("n"), F.count_if("bad").alias("n_bad"), *places)
    some = kinds.where((F.col("n") < urls.count()) & (F.col("n_bad") < F.col("n")))
    return some.groupBy("n", "n_bad", "s1", "s2").agg(F.min("token").alias("item"), F.array_sort(F.collect_set("token")).alias("tokens"))


def learn_rules(
    labelled: DataFrame, min_support: float = 0.005, min_urls: int = 25, min_confidence: float = 0.7, min_odds_ratio: float = 1.5
) -> DataFrame:
    """``(rule_id, tokens, confidence)``: token combinations that mark bad URLs, from ``labelled(url, bad)``.

    A rule's tokens occur in at least ``min_urls`` bad URLs, and for two or more
    tokens these are at least ``min_support`` of all rows.  At least ``min_confidence`` of the URLs
    that hold them are bad.  The odds that such a URL is bad are at least
    ``min_odds_ratio`` times those of all labelled URLs, which a sure rule
    fulfils however common bad URLs are.  Rules that a shorter one of no less confidence makes superfluous are
    left out.  ``min_support`` bounds the combinations that are tried.
    """
    known = labelled.where("url is not null").select("url", F.coalesce("bad", F.lit(False)).alias("bad"))
    urls = stored(known.withColumn("tokens", tokens_of(F.col("url"))), "labelled-urls")
    total, bad = urls.agg(F.count("*"), F.count_if("bad")).first()
    telling = F.col("confidence") * (total - bad) >= min_odds_ratio * bad * (1 - F.col("confidence"))
    support = min(1.0, max(min_support, min_urls / max(total, 1)))
    merged = stored(_merged_tokens(urls).select("item", "tokens"), "url-tokens")
    items = F.when(F.col("bad"), F.array_append("items", F.lit(BAD))).otherwise(F.col("items"))
    baskets = (
        urls.groupBy("url", "bad", "tokens")
        .agg(F.count("*").cast("int").alias("n"))
        .select("url", "bad", "n", F.explode("tokens").alias("item"))
        .join(merged.select("item"), "item")
        .groupBy("url", "bad", "n")
        .agg(F.collect_list("item").alias("items"))
        .select(F.explode(F.array_repeat(items, F.col("n"))).alias("items"))
    )
    rare = total / max(baskets.count(), 1)  # the support counts all URLs, also those without an item
    support = min(1.0, support * rare)
    model = FPGrowth(itemsCol="items", minSupport=support, minConfidence=min_confidence).fit(baskets)
    combined = model.associationRules.where((F.get("consequent", F.lit(0)) == BAD) & (F.size("antecedent") > 1))
    single = (
        urls.select(F.explode("tokens").alias("token"), "bad")
        .groupBy("token")
        .agg(F.count_if("bad").alias("n_bad"), (F.count_if("bad") / F.count("*")).alias("confidence"))
        .where((F.col("n_bad") >= min_urls) & (F.col("confidence") >= min_confidence))
    )
    rules = (
        combined.select("antecedent", F.explode("antecedent").alias("item"), "confidence")
        .join(merged, "item")
        .groupBy("antecedent", "confidence")
        .agg(F.array_sort(F.flatten(F.collect_list("tokens"))).alias("tokens"))
        .select("tokens", "confidence")
        .union(single.select(F.array("token"), "confidence"))
        .where(telling)
        .withColumn("rule_id", F.xxhash64("tokens"))
    )
    item = rules.select("rule_id", "confidence", F.size("tokens").alias("n"), F.explode("tokens").alias("token"))
    longer = rules.select(F.col("rule_id").alias("of"), F.col("confidence").alias("own"), F.size("tokens").alias("size"), F.explode("tokens").alias("token"))
    superfluous = (
        item.join(longer, "token")
        .where((F.col("n") < F.col("size")) & (F.col("confidence") >= F.col("own")))
        .groupBy("of", "rule_id", "n").count().where("count = n").select(F.col("of").alias("rule_id")).distinct()
    )
    return rules.join(superfluous, "rule_id", "left_anti").select("rule_id", "tokens", "confidence")


def matching_urls(urls: DataFrame, rules: DataFrame) -> DataFrame:
    """The distinct ``url`` values that hold all tokens of one of the rules."""
    index = rules.select("rule_id", F.size("tokens").alias("n"), F.explode("tokens").alias("token"))
    return (
        urls.select("url").distinct().select("url", F.explode(tokens_of(F.col("url"))).alias("token"))
        .join(index, "token")
        .groupBy("url", "rule_id", "n").count()
        .where("count = n")
        .select("url")
        .distinct()
    )


def judge_urls(
    pages: DataFrame, curated: DataFrame, labelled: DataFrame, id_col: str = "page_id", url_col: str = "url", **thresholds
) -> DataFrame:
    """Per row ``page_id``, ``host``, ``path``, the curated ``rule`` that fits (or null) and ``verdict``.

    Without a curated rule, URLs that a learnt rule matches are blocked, others
    allowed.  A null URL and one without ``://`` has an empty host and path and
    is allowed.  Repeated rows are judged alike.  Without labelled URLs nothing
    is learnt.
    """
    url = F.col("url")
    own = pages.select(F.col(id_col).alias("page_id"), F.col(url_col).alias("url"))
    own = own.select("page_id", "url", host_of(url).alias("host"), path_of(url).alias("path"))
    blocked = matching_urls(own, learn_rules(labelled, **thresholds)).select("url", F.lit("block").alias("learnt"))
    return (
        own.join(curated_verdicts(own, curated), ["host", "path"], "left")
        .join(blocked, "url", "left")
        .select("page_id", "host", "path", "rule", F.coalesce("verdict", "learnt", F.lit("allow")).alias("verdict"))
    )


def looks_bad(html: Column, min_words: int = 50, max_symbol_share: float = 0.1) -> Column:
    """Whether a page has fewer than ``min_words`` words of text, or more than a share of them end in ``#``, ``*``, ``%`` or the like."""
    text = F.regexp_replace(F.coalesce(html, F.lit("")), r"(?is)<(script|style)\b.*?</\1\s*>|<[^>]*>", " ")
    words, marked = F.regexp_count(text, F.lit(r"\S+")), F.regexp_count(text, F.lit(r"[#*%$|~^]{2,}(?=\s|$)"))
    return (words < min_words) | (marked > max_symbol_share * words)
