"""URL filtering with explicit rules and a gradient-boosted tree fallback for unmatched URLs."""

from __future__ import annotations

import string
from collections.abc import Mapping
from dataclasses import dataclass

from pyspark.ml.classification import GBTClassificationModel, GBTClassifier
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_distinct,
    array_remove,
    avg,
    broadcast,
    coalesce,
    col,
    count,
    count_distinct,
    explode,
    greatest,
    length,
    lit,
    log2,
    pmod,
    regexp_count,
    regexp_extract,
    replace,
    split,
    struct,
    translate,
    when,
    xxhash64,
    zeroifnull,
)

from carelake.llm.expressions import bind
from carelake.session import materialize

ALLOW, BLOCK = "allow", "block"

_HOST_AND_PATH = r"://([^/?#]*)([^?#]*)"

# Suffixes to target-encode, as name -> (source column, extraction regex).
_SUFFIXES = {
    "top_domain": ("host", r"\.([^.]*+)$"),
    "site": ("host", r"(?:^|\.)([^.]*+\.[^.]*+)$"),
    "extension": ("path", r"\.([^./]*+)$"),
}

# Pseudo-count used to smooth each suffix's block rate towards the global rate.
_PRIOR_URL_COUNT = 5


def apply_rules(pages: DataFrame, rules: Mapping[str, str]) -> DataFrame:
    """Return `page_id`, `url`, `host` and `path` with the matching `rule` and its `verdict`.

    `rules` maps patterns such as `example.org/es/` to verdicts. A rule matches its host and all
    subdomains by path prefix. The longest rule takes precedence, with ties broken by the longer
    host. A null URL or one without `://` has an empty host and path and matches no rule.
    """
    host, path = col("host"), col("path")
    matches = []
    for rule in sorted(
        rules, key=lambda text: (len(text), text.find("/")), reverse=True
    ):
        domain = rule.partition("/")[0]
        in_domain = (host == domain) | host.endswith(f".{domain}")
        outcome = struct(lit(rule).alias("rule"), lit(rules[rule]).alias("verdict"))
        matches.append(
            when(in_domain & path.startswith(rule.removeprefix(domain)), outcome)
        )
    best_match = coalesce(
        *matches, lit(None).cast("struct<rule string, verdict string>")
    )
    parsed = _with_host_and_path(pages.select("page_id", "url"))
    return parsed.withColumns(
        {"rule": best_match["rule"], "verdict": best_match["verdict"]}
    )


@dataclass(frozen=True)
class UrlModel:
    """Gradient-boosted tree classifier over lexical URL features and target-encoded suffixes."""

    suffixes: DataFrame
    blocked_share: float
    trees: GBTClassificationModel | None

    @classmethod
    def fit(
        cls,
        labelled: DataFrame,
        max_urls: int = 100_000,
        trees: int = 16,
        max_depth: int = 4,
    ) -> UrlModel:
        """Train on a deterministic sample of at most `max_urls` distinct `url`, `verdict` rows.

        Rows with a null in either column are skipped. To avoid target leakage, a quarter of the
        sample is used for suffix statistics and the rest to train the trees. Unless both classes
        occur in the training split, every URL scores the sample's block rate (0 if it is empty).
        """
        url_hash = xxhash64("url")
        label = (col("verdict") == BLOCK).cast("double")
        examples = labelled.select("url", label.alias("label")).dropna().distinct()
        sampled_urls = examples.orderBy(url_hash, "url", "label").limit(max_urls)
        sample = materialize(_with_host_and_path(sampled_urls))
        is_holdout = pmod(url_hash, lit(4)) == 0
        block_rate, num_classes = sample.agg(
            zeroifnull(avg("label")), count_distinct(when(~is_holdout, col("label")))
        ).first()
        stats = materialize(
            sample.filter(is_holdout)
            .select("label", explode(array(*map(_suffix_key, _SUFFIXES))).alias("key"))
            .groupBy("key")
            .agg(
                struct(count("*").alias("urls"), F.sum("label").alias("blocked")).alias(
                    "n"
                )
            )
        )
        if num_classes < 2:
            return cls(stats, block_rate, None)
        gbt = GBTClassifier(maxIter=trees, maxDepth=max_depth, stepSize=0.3, seed=0)
        train_df = _with_features(sample.filter(~is_holdout), stats, block_rate)
        return cls(
            stats,
            block_rate,
            gbt.fit(materialize(train_df.select("label", "features"))),
        )

    def score(self, parsed: DataFrame) -> DataFrame:
        """Add `block_score`, from 0 to 1, to rows with a `url`, `host` and `path`."""
        if self.trees is None:
            return parsed.withColumn("block_score", lit(self.blocked_share))
        scored = self.trees.transform(
            _with_features(parsed, self.suffixes, self.blocked_share)
        )
        score = vector_to_array(col("probability"))[1]
        return scored.select(*parsed.columns, score.alias("block_score"))


def filter_urls(
    pages: DataFrame, rules: Mapping[str, str], model: UrlModel, threshold: float = 0.5
) -> DataFrame:
    """Return `page_id`, `host`, `path`, `rule`, `verdict` and `block_score` for every row.

    A URL that matches no rule is blocked if its score exceeds `threshold`. Null URLs are scored as
    empty, long URLs are not truncated, and duplicates get the same result. Pages are not shuffled.
    """
    predicted = when(col("block_score") > threshold, BLOCK).otherwise(ALLOW)
    verdict = coalesce("verdict", predicted).alias("verdict")
    scored = model.score(apply_rules(pages, rules))
    return scored.select("page_id", "host", "path", "rule", verdict, "block_score")


def _with_host_and_path(urls: DataFrame) -> DataFrame:
    url = coalesce("url", lit(""))
    host, path = (regexp_extract(url, _HOST_AND_PATH, group) for group in (1, 2))
    lowercase_host = translate(host, string.ascii_uppercase, string.ascii_lowercase)
    return urls.withColumns({"url": url, "host": lowercase_host, "path": path})


def _suffix_key(name: str) -> Column:
    return xxhash64(lit(name), regexp_extract(*_SUFFIXES[name], 1))


def character_entropy(text: Column) -> Column:
    """Return the Shannon entropy of a string's characters in bits, or 0 for an empty string."""

    def add_entropy_term(acc: Column, character: Column) -> Column:
        probability = 1 - length(replace(text, character)) / length(text)
        return acc - bind(probability, lambda p: zeroifnull(p * log2(p)))

    return aggregate(
        array_remove(array_distinct(split(text, "")), ""), lit(0.0), add_entropy_term
    )


def _with_features(
    parsed: DataFrame, suffix_stats: DataFrame, block_rate: float
) -> DataFrame:
    def count_matches(part: Column, pattern: str) -> Column:
        return regexp_count(part, lit(pattern))

    url = col("url")
    host = col("host")
    path = col("path")
    query = regexp_extract(url, r"^[^?#]*+\?([^#]*)", 1)
    features = [
        *[length(part) for part in (url, host, path, query)],
        count_matches(path, "[^/]+"),
        count_matches(host, "[^.]+"),
        count_matches(host, "-"),
        count_matches(query, "[^&;]+"),
        *[
            count_matches(part, r"\d") / greatest(length(part), lit(1))
            for part in (url, host)
        ],
        *[character_entropy(part) for part in (url, host, path)],
    ]
    for name in _SUFFIXES:
        # Safe to broadcast: each sampled URL adds at most three rows of three numbers.
        lookup = broadcast(suffix_stats.withColumnRenamed("n", name))
        parsed = parsed.withColumn("key", _suffix_key(name)).join(lookup, "key", "left")
        total = zeroifnull(f"{name}.urls")
        blocked = zeroifnull(f"{name}.blocked")
        features += [
            total,
            (blocked + _PRIOR_URL_COUNT * block_rate) / (total + _PRIOR_URL_COUNT),
        ]
    return parsed.withColumn("features", array_to_vector(array(*features)))
