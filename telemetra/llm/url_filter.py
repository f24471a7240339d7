"""Allow or block URLs by rules, and by boosted trees on lexical features where no rule fits."""

from __future__ import annotations

import string
from dataclasses import dataclass

from pyspark.ml.classification import GBTClassificationModel, GBTClassifier
from pyspark.ml.feature import VectorAssembler
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from telemetra.llm.tables import SMALL_BYTES, stored
from telemetra.plans_support import broadcast_if_small

FEATURES = ["url_length", "host_length", "path_depth", "host_labels", "digit_ratio", "hyphens", "entropy",
            "parameters", "suffix_block_rate", "suffix_share"]


# So many URLs with the usual verdicts are added to each suffix.
_USUAL = 20


@dataclass(frozen=True)
class Rule:
    """``place`` is a host and the beginning of a path; it covers the host's subdomains too."""

    verdict: str
    place: str

    def fits(self) -> Column:
        host, slash, path = self.place.partition("/")
        return ((F.col("host") == host) | F.endswith("host", F.lit("." + host))) \
            & F.startswith("path", F.lit(slash + path))


def with_host_and_path(urls: DataFrame) -> DataFrame:
    """Add ``host`` (A-Z in lower case) and ``path``; both are empty without a ``://``."""
    start = F.locate("://", F.col("url"))
    rest = F.when(start > 0, F.substr("url", start + 3)).otherwise("")
    host = F.regexp_extract(rest, "^[^/?#]*", 0)
    path = F.regexp_extract(rest, "^[^/?#]*([^?#]*)", 1)
    return urls.withColumns({
        "host": F.translate(host, string.ascii_uppercase, string.ascii_lowercase), "path": path})


def with_rule(urls: DataFrame, rules: list[Rule]) -> DataFrame:
    """Add ``rule`` and ``rule_verdict`` of the longest rule that fits, or nulls."""
    none = F.lit(None).cast("string")
    ordered = sorted(rules, key=lambda r: -len(r.place))
    return urls.withColumns({
        name: F.coalesce(*[F.when(r.fits(), F.lit(value(r))) for r in ordered], none)
        for name, value in (("rule", lambda r: r.place), ("rule_verdict", lambda r: r.verdict))})


def with_features(urls: DataFrame, suffixes: DataFrame) -> DataFrame:
    """Add the lexical features of each URL; ``suffixes`` has the statistics of hosts' last labels."""
    url = F.coalesce("url", F.lit(""))
    letters = F.split(url, "")
    share = lambda c: (F.length(url) - F.length(F.replace(url, c, F.lit("")))) / F.length(url)
    entropy = F.aggregate(F.array_distinct(F.filter(letters, lambda c: c != "")), F.lit(0.0),
                          lambda total, c: total - share(c) * F.log2(share(c)))
    count = lambda text, pattern: F.length(F.regexp_replace(text, f"[^{pattern}]", "")).cast("double")
    own = urls.withColumns({
        "suffix": F.substring_index("host", ".", -1),
        "url_length": F.length(url).cast("double"), "host_length": F.length("host").cast("double"),
        "path_depth": count("path", "/"), "host_labels": count("host", "."),
        "digit_ratio": count(url, "0-9") / F.greatest(F.length(url), F.lit(1)),
        "hyphens": count("host", "\\-"), "entropy": F.coalesce(entropy, F.lit(0.0)),
        "parameters": count(url, "?&")})
    return own.join(suffixes, "suffix", "left").fillna(
        {"suffix_block_rate": 0.5, "suffix_share": 0.0})


def train_url_model(labelled: DataFrame, sample_rows: int = 20000,
                    trees: int = 10) -> tuple[GBTClassificationModel | None, DataFrame]:
    """Fit boosted trees on ``labelled(url, host, path, rule, verdict)``; also returns the suffix statistics.

    The statistics cover all labelled URLs, and lean to the usual share of blocked ones where a suffix has few.  A suffix
    whose labels all come from one rule has none: they tell of that rule, not of the suffix. the trees are fitted on at most ``sample_rows``, chosen by their hash.
    Without examples of both verdicts there is no model.
    """
    examples = labelled.select("url", "host", "path", "rule", (F.col("verdict") == "block").cast("double").alias("label"))
    sample = examples.orderBy(F.xxhash64("url"), "url").limit(sample_rows).persist()
    total, kinds = examples.count(), sample.agg(F.count_distinct("label")).first()[0]
    usual = examples.agg(F.avg("label")).first()[0]
    suffixes = examples.groupBy(F.substring_index("host", ".", -1).alias("suffix")).agg(
        ((F.sum("label") + _USUAL * F.lit(usual)) / (F.count("*") + _USUAL)).alias("suffix_block_rate"),
        (F.count("*") / F.lit(max(total, 1))).alias("suffix_share"), F.count_distinct("rule").alias("rules")).where(
        "rules > 1").drop("rules")
    suffixes = broadcast_if_small(stored(suffixes, "suffixes"), SMALL_BYTES)
    if kinds < 2:
        return None, suffixes
    rows = VectorAssembler(inputCols=FEATURES, outputCol="features").transform(with_features(sample, suffixes))
    return GBTClassifier(maxIter=trees, maxDepth=4, seed=1, checkpointInterval=-1).fit(
        rows.select("features", "label")), suffixes


def judge_urls(pages: DataFrame, rules: list[Rule]) -> DataFrame:
    """Judge every row of ``pages(page_id, url)``: ``page_id, host, path, rule, verdict``.

    The longest rule that fits decides.  Other URLs get the verdict of trees trained on the URLs the rules
    decide, or ``allow`` when those do not hold both verdicts.  A URL that is null or has no ``://`` has an empty
    host and path and fits no rule; repeated rows each give a row; other columns are ignored.
    """
    judged = with_rule(with_host_and_path(pages.select("page_id", "url")), rules)
    model, suffixes = train_url_model(
        judged.where("rule IS NOT NULL").withColumnRenamed("rule_verdict", "verdict"))
    predicted = F.lit("allow")
    if model is not None:
        judged = model.transform(VectorAssembler(inputCols=FEATURES, outputCol="features").transform(
            with_features(judged, suffixes)))
        predicted = F.when(F.col("prediction") == 1, "block").otherwise("allow")
    return judged.select("page_id", "host", "path", "rule",
                         F.coalesce("rule_verdict", predicted).alias("verdict"))
