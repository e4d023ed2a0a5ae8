"""Classify URLs with rules, falling back to the likelihood ratio of two character-level language models.

One variable-order Markov model is trained on accepted URLs and one on rejected URLs. Each predicts a character from its
longest sufficiently frequent context, interpolated with shorter contexts using Witten-Bell smoothing. A URL's mean
per-character log-likelihood ratio is calibrated to a probability on held-out URLs.
Training and scoring use only DataFrame operations, and the models are stored as DataFrames.
"""

import math
import string
from collections.abc import Sequence
from dataclasses import dataclass, replace

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from farpoint.functions.columns import column, uniform, unique_column_name
from farpoint.operators.joins import salted_join, sized_join
from farpoint.sources.storage import checkpoint_dataframe

ALLOW, BLOCK = "allow", "block"
MAX_CONTEXT = 4
MIN_CONTEXT_COUNT = 3
CALIBRATION_SHARE = 0.2
# Normalised URLs use 59 visible ASCII characters, plus X (any other character) and E (end marker). S is start padding.
ALPHABET_SIZE = 61
_MIN_VARIANCE = 1e-4


@dataclass(frozen=True)
class UrlRule:
    """A rule that matches URLs on `host` or any of its subdomains whose path starts with `path`."""

    verdict: str
    host: str
    path: str = "/"

    def __post_init__(self):
        if self.verdict not in (ALLOW, BLOCK):
            raise ValueError(f"a verdict is {ALLOW} or {BLOCK}, not {self.verdict}")

    @property
    def name(self) -> str:
        return self.host + self.path


def _ascii_lower(text: Column) -> Column:
    return F.translate(text, string.ascii_uppercase, string.ascii_lowercase)


def apply_rules(
    pages: DataFrame, rules: Sequence[UrlRule], url: str = "url"
) -> DataFrame:
    """Add `host`, `path`, and the `rule` and `verdict` of the longest matching rule. Ties go to the first rule listed.

    The host spans from the first `://` to the next `/`, `?` or `#` and is ASCII-lowercased; the path ends at `?` or `#`.
    Both are empty if the URL is null or lacks `://`. `rule` and `verdict` are null if no rule matches.
    """
    host, path = (
        F.regexp_extract(F.nvl(column(url), F.lit("")), "://([^/?#]*)([^?#]*)", group)
        for group in (1, 2)
    )
    parsed_df = pages.withColumns({"host": _ascii_lower(host), "path": path})
    dotted_host = F.concat(F.lit("."), "host")
    null_string = F.lit(None).cast("string")
    conditions = {
        rule: dotted_host.endswith(f".{rule.host}")
        & F.col("path").startswith(rule.path)
        for rule in sorted(rules, key=lambda rule: -len(rule.name))
    }
    rule_name = F.coalesce(
        *(F.when(condition, rule.name) for rule, condition in conditions.items()),
        null_string,
    )
    verdict = F.coalesce(
        *(F.when(condition, rule.verdict) for rule, condition in conditions.items()),
        null_string,
    )
    return parsed_df.withColumns({"rule": rule_name, "verdict": verdict})


def normalise_url(url: Column) -> Column:
    """Normalise a URL for the models: lowercase it, strip the scheme and replace digits with 0. Null becomes empty."""
    without_scheme = F.regexp_replace(
        _ascii_lower(F.nvl(url, F.lit(""))), r"^[a-z][a-z0-9+.-]*://", ""
    )
    return F.regexp_replace(
        F.regexp_replace(without_scheme, "[1-9]", "0"), "[^!-~]", "X"
    )


def _url_key(address: Column) -> Column:
    return F.unhex(F.md5(address))


def _explode_ngrams(address: Column, max_context: int) -> Column:
    """Explode a normalised URL into one n-gram per character and end marker, with `max_context` preceding characters."""
    padded = F.concat(F.lit("S" * max_context), address, F.lit("E"))
    return F.explode(
        F.regexp_extract_all(padded, F.lit(f"(?=(.{{{max_context + 1}}}))."))
    )


def _with_contexts(ngrams_df: DataFrame, max_context: int) -> DataFrame:
    contexts_sql = ", ".join(
        f"substr(gram, {start + 1}, {max_context - start})"
        for start in range(max_context + 1)
    )
    return ngrams_df.selectExpr(
        "*", f"explode(array({contexts_sql})) as context", "right(gram, 1) as symbol"
    )


def count_contexts(examples: DataFrame, max_context: int, min_count: int) -> DataFrame:
    """Count next-character frequencies per `context` for both models, from normalised `address` and `accepted` columns.

    Contexts with fewer than `min_count` occurrences are pruned, which makes the models variable-order. The size of
    each row's maps is bounded by the alphabet size.
    """
    ngrams_df = examples.select(
        "accepted", _explode_ngrams(F.col("address"), max_context).alias("gram")
    )
    ngram_counts_df = _with_contexts(
        ngrams_df.groupBy("accepted", "gram").count(), max_context
    )
    symbols_df = ngram_counts_df.groupBy("context", "accepted", "symbol").agg(
        F.sum("count").alias("n")
    )

    def agg_counts(predicate: str) -> Column:
        counts_sql = (
            f"map_from_entries(collect_list(if({predicate}, struct(symbol, n), null)))"
        )
        return F.expr(
            f"struct({counts_sql} as counts, sum(if({predicate}, n, 0)) as total)"
        )

    contexts_df = symbols_df.groupBy("context").agg(
        agg_counts("accepted").alias("good"), agg_counts("not accepted").alias("bad")
    )
    return contexts_df.filter(F.col("good.total") + F.col("bad.total") >= min_count)


def _witten_bell_probability(model_name: str) -> Column:
    """Interpolate contexts from shortest to longest, weighting the lower order by the number of distinct next symbols."""

    def interpolate(lower_order: Column, level: Column) -> Column:
        stats = level[model_name]
        return F.nvl(
            F.try_divide(
                stats["n"] + stats["kinds"] * lower_order,
                stats["total"] + stats["kinds"],
            ),
            lower_order,
        )

    return F.aggregate("levels", F.lit(1.0 / ALPHABET_SIZE), interpolate)


@dataclass(frozen=True)
class UrlModel:
    """Materialised `count_contexts` output, with a linear calibration from log ratio to log odds of acceptance."""

    contexts: DataFrame
    max_context: int
    slope: float = 1.0
    intercept: float = 0.0

    def ratios(self, addresses: DataFrame) -> DataFrame:
        """Return `url_key` and `log_ratio` for each normalised `address`, smoothing each distinct n-gram once.

        The input must already be deduplicated and materialised.
        """
        address = F.col("address")
        keyed_df = addresses.select(_url_key(address).alias("url_key"), address)
        ngrams_df = keyed_df.select(
            "url_key", _explode_ngrams(address, self.max_context).alias("gram")
        )
        ngram_contexts_df = _with_contexts(
            checkpoint_dataframe(ngrams_df.select("gram").distinct()), self.max_context
        )
        stats_sql = ", ".join(
            f"struct(nvl({m}.counts[symbol], 0) as n, size({m}.counts) as kinds, {m}.total as total) as {m}"
            for m in ("good", "bad")
        )
        levels = F.expr(
            f"sort_array(collect_list(struct(length(context), {stats_sql})))"
        )
        by_ngram = sized_join(
            ngram_contexts_df, self.contexts, "context", F.col("gram"), "left"
        ).groupBy("gram")
        log_ratio = F.log(
            _witten_bell_probability("good") / _witten_bell_probability("bad")
        ).alias("log_ratio")
        ratios_df = checkpoint_dataframe(
            by_ngram.agg(levels.alias("levels")).select("gram", log_ratio)
        )
        # Sum as decimals so the result does not depend on aggregation order.
        mean = F.sum(F.col("log_ratio").cast("decimal(8, 5)")).cast("double") / F.count(
            "*"
        )
        return (
            sized_join(ngrams_df, ratios_df, "gram", F.col("url_key"))
            .groupBy("url_key")
            .agg(mean.alias("log_ratio"))
        )

    def calibrated(self, held_out: DataFrame) -> "UrlModel":
        """Calibrate on held-out `address` and `accepted` rows by fitting equal-variance Gaussians to per-class ratios."""
        labels_df = held_out.select(
            _url_key(F.col("address")).alias("url_key"), "accepted"
        )
        scored_df = self.ratios(held_out.select("address").distinct()).join(
            labels_df, "url_key"
        )
        moments = [
            F.count("*").alias("n"),
            F.avg("log_ratio").alias("mean"),
            F.var_pop("log_ratio").alias("variance"),
        ]
        class_stats = sorted(scored_df.groupBy("accepted").agg(*moments).collect())
        if len(class_stats) < 2:
            return self
        bad, good = class_stats
        pooled_variance = max(
            (bad.n * bad.variance + good.n * good.variance) / (bad.n + good.n),
            _MIN_VARIANCE,
        )
        slope = max(good.mean - bad.mean, 0.0) / pooled_variance
        intercept = math.log(good.n / bad.n) - slope * (good.mean + bad.mean) / 2
        return replace(self, slope=round(slope, 6), intercept=round(intercept, 6))

    def score(
        self, pages: DataFrame, url: str = "url", page_id: str = "page_id"
    ) -> DataFrame:
        """Add `log_ratio` and `allow_probability`. Duplicate URLs are scored once; the join is salted by `page_id`."""
        address = normalise_url(column(url))
        join_key = unique_column_name(pages, "url_key")
        ratios_df = self.ratios(
            checkpoint_dataframe(pages.select(address.alias("address")).distinct())
        ).toDF(join_key, "log_ratio")
        keyed_df = pages.withColumn(join_key, _url_key(address)).drop("log_ratio")
        probability = 1.0 / (
            1.0 + F.exp(-(self.slope * F.col("log_ratio") + self.intercept))
        )
        scored_df = salted_join(
            keyed_df, ratios_df, join_key, column(page_id), "left"
        ).drop(join_key)
        return scored_df.withColumn("allow_probability", probability)


def fit_url_model(
    examples: DataFrame,
    url: str = "url",
    verdict: str = "verdict",
    max_context: int = MAX_CONTEXT,
    min_context_count: int = MIN_CONTEXT_COUNT,
) -> UrlModel:
    """Fit a model on the distinct normalised URLs labelled `allow` or `block`, holding out 20% for calibration.

    If the holdout set lacks either class, the raw log ratio is used as the log odds. With no examples, all ratios are 0.
    """
    labelled_df = examples.filter(column(verdict).isin(ALLOW, BLOCK))
    urls_df = labelled_df.select(
        normalise_url(column(url)).alias("address"),
        (column(verdict) == ALLOW).alias("accepted"),
    )
    urls_df = checkpoint_dataframe(urls_df.distinct())
    is_held_out = uniform(F.col("address")) < CALIBRATION_SHARE
    contexts_df = checkpoint_dataframe(
        count_contexts(urls_df.filter(~is_held_out), max_context, min_context_count)
    )
    return UrlModel(contexts_df, max_context).calibrated(urls_df.filter(is_held_out))


def classify_urls(
    pages: DataFrame,
    rules: Sequence[UrlRule],
    model: UrlModel | None = None,
    min_probability: float = 0.5,
    url: str = "url",
    page_id: str = "page_id",
) -> DataFrame:
    """Add the columns from `apply_rules` and `UrlModel.score`, with a non-null `verdict` for every row.

    If no rule matches, a URL is allowed when its probability is at least `min_probability`. If `model` is omitted, one
    is trained on the pages labelled by the rules. URLs are not truncated, and null URLs are treated as empty strings.
    Duplicate rows are preserved and get the same verdict. Empty input produces empty output.
    """
    labelled_df = apply_rules(pages, rules, url)
    scored_df = (model or fit_url_model(labelled_df, url)).score(
        labelled_df, url, page_id
    )
    model_verdict = F.when(
        F.col("allow_probability") >= min_probability, ALLOW
    ).otherwise(BLOCK)
    return scored_df.withColumn("verdict", F.coalesce("verdict", model_verdict))
