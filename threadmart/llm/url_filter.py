"""Allow or block URLs by explicit rules and host reputation, using only built-in Spark functions.

Reputation uses a hierarchical beta-binomial model. A host's bad-page rate has a beta prior centred on its
registered domain's rate, the domain's on its suffix's rate, and the suffix's on the global rate. The prior
strength at each level is estimated from the data. Hosts with few or no labelled pages therefore shrink
towards their parent's rate, while hosts with many rely on their own counts. A host is blocked only if the
lower confidence bound of its rate exceeds the threshold.

Page counts are partially aggregated before any shuffle, and the model is fitted on one row per host.
"""

from collections.abc import Collection, Sequence
from dataclasses import dataclass
from statistics import NormalDist

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from threadmart.operators.joins import lookup_join
from threadmart.storage.scratch import materialize, scratch_space

# Common multi-label public suffixes. Every top-level domain also counts as a suffix.
PUBLIC_SUFFIXES = tuple(
    "ac.uk co.uk gov.uk org.uk com.au edu.au gov.au net.au org.au co.nz co.za co.in co.jp ne.jp or.jp co.kr com.ar "
    "com.br com.cn com.hk com.mx com.sg com.tr com.tw blogspot.com github.io".split()
)
# Lower bound on the intraclass correlation, which caps the shrinkage at each level.
MIN_CORRELATION = 0.005

_UPPER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"
_LEVELS = ("site", "domain", "suffix", "web")


@dataclass(frozen=True)
class UrlRule:
    """A rule that applies ``verdict`` to URLs on ``host`` or its subdomains whose path starts with ``path``."""

    verdict: str
    host: str
    path: str = ""

    @property
    def name(self) -> str:
        return self.host + self.path


def url_host(url: Column | str) -> Column:
    """Extract the ASCII-lowercased host, from the first ``://`` to the next ``/``, ``?`` or ``#``. Empty if absent."""
    return F.translate(
        F.regexp_extract(F.coalesce(url, F.lit("")), "://([^/?#]*)", 1),
        _UPPER,
        _UPPER.lower(),
    )


def url_path(url: Column | str) -> Column:
    """Extract the path, from the end of the host to the next ``?`` or ``#``. Empty if there is no host."""
    return F.regexp_extract(F.coalesce(url, F.lit("")), "://[^/?#]*([^?#]*)", 1)


def is_junk_page(
    html: Column | str, min_letters: int = 200, max_symbol_ratio: float = 0.1
) -> Column:
    """Flag pages with too little text or too many symbols, as a heuristic for unlabelled data. Null for null input."""
    text = F.regexp_replace(
        html, r"(?is)<(?:(script|style)\b.*?(?:</\1\s*>|\z)|[^<>]*>)", " "
    )
    text = F.regexp_replace(text, r"&#?\w{1,32};", "&")
    n_symbols = F.regexp_count(text, F.lit(r"[^\p{L}\p{M}\p{N}\s]"))
    n_chars = F.length(F.replace(F.regexp_replace(text, r"[\t-\r]+", ""), F.lit(" ")))
    junk_flags = F.transform(
        F.array(F.array(n_symbols, n_chars)),
        lambda n: (n[1] - n[0] < min_letters) | (n[0] > max_symbol_ratio * n[1]),
    )
    return junk_flags[0]


def compute_host_reputation(
    outcomes: DataFrame,
    confidence: float = 0.95,
    suffixes: Collection[str] = PUBLIC_SUFFIXES,
) -> DataFrame:
    """Aggregate (host, bad) rows, where ``bad`` is nullable, into one reputation row per host.

    Each row has the ``labelled`` and ``bad`` page counts, the posterior mean ``bad_rate``, and its approximate lower
    bound ``bad_rate_low`` at ``confidence``. Hosts that differ only in userinfo, port or trailing dot are one site.
    """
    with scratch_space() as scratch:
        counts = outcomes.groupBy("host").agg(
            F.count("bad").alias("labelled"), F.count_if("bad").alias("bad")
        )
        hosts = scratch.keep(_with_host_hierarchy(counts, suffixes))
        levels, child_counts = [], hosts.withColumnsRenamed(
            {"labelled": "n", "bad": "k"}
        )
        for depth, parent in enumerate(_LEVELS[1:]):
            level_counts = scratch.keep(_sum_counts(child_counts, *_LEVELS[depth:]))
            correlation = _estimate_correlation(level_counts, parent)
            levels.append((level_counts, _LEVELS[depth], parent, 1 / correlation - 1))
            # Pages within a group are correlated, so scale to the effective sample size before rolling up.
            ess_factor = 1 / (1 + F.greatest(F.col("n") - 1, F.lit(0)) * correlation)
            child_counts = level_counts.withColumns(
                {"n": F.col("n") * ess_factor, "k": F.col("k") * ess_factor}
            )
        posterior = _sum_counts(child_counts, "web").withColumn(
            "mean", (F.col("k") + 0.5) / (F.col("n") + 1)
        )
        for level_counts, _, parent, prior_strength in reversed(levels):
            weight = F.col("n") + prior_strength
            estimates = {
                "mean": (F.col("k") + prior_strength * F.col("mean")) / weight,
                "weight": weight,
            }
            posterior = lookup_join(
                level_counts, posterior.select(parent, "mean"), [parent]
            ).withColumns(estimates)
        lower = _wilson_lower_bound(
            F.col("mean"), F.col("weight"), NormalDist().inv_cdf(confidence)
        )
        rates = posterior.select(
            "site",
            F.round("mean", 9).alias("bad_rate"),
            F.round(lower, 9).alias("bad_rate_low"),
        )
        return materialize(lookup_join(hosts, rates, ["site"]).drop("site", "web"))


def filter_urls(
    pages: DataFrame,
    outcomes: DataFrame,
    rules: Sequence[UrlRule] = (),
    max_bad_rate: float = 0.5,
    confidence: float = 0.95,
    suffixes: Collection[str] = PUBLIC_SUFFIXES,
    url_column: str = "url",
    outcome_column: str = "bad",
) -> DataFrame:
    """Add ``host``, ``path``, ``rule``, ``verdict``, ``bad_rate`` and ``bad_rate_low`` columns to ``pages``.

    ``outcomes`` holds URLs labelled as bad or not. The longest matching rule sets the verdict, with ties going to the
    first listed. If no rule matches, a page is blocked when ``bad_rate_low`` exceeds ``max_bad_rate``.

    Null URLs and URLs without ``://`` map to the empty host, and long URLs are not truncated. Null outcomes are
    ignored; with no outcomes, only rules can block. Duplicate rows are preserved and counted each time, and empty
    input gives empty output. Existing columns with the names above are replaced; other columns pass through.
    """
    labelled = outcomes.select(
        url_host(url_column).alias("host"),
        F.col(outcome_column).cast("boolean").alias("bad"),
    )
    all_hosts = labelled.unionByName(
        pages.select(url_host(url_column).alias("host")), allowMissingColumns=True
    )
    rates = compute_host_reputation(all_hosts, confidence, suffixes).select(
        "host", "bad_rate", "bad_rate_low"
    )
    added_columns = ("rule", "verdict", "bad_rate", "bad_rate_low")
    parsed_df = pages.withColumns(
        {"host": url_host(url_column), "path": url_path(url_column)}
    ).drop(*added_columns)
    nested_df = parsed_df.select(F.struct("*").alias("row"), "host", "path")
    reputation_verdict = F.when(
        F.col("bad_rate_low") > max_bad_rate, "block"
    ).otherwise("allow")
    rule_matches = [
        F.when(_matches_rule(rule), F.array(F.lit(rule.name), F.lit(rule.verdict)))
        for rule in sorted(rules, key=lambda rule: -len(rule.name))
    ]
    decision = F.coalesce(*rule_matches, F.array(F.lit(None), reputation_verdict))
    result = lookup_join(nested_df, rates, ["host"], "left").withColumns(
        {"rule": decision[0], "verdict": decision[1]}
    )
    return result.select("row.*", *added_columns)


def _matches_rule(rule: UrlRule) -> Column:
    host = F.col("host")
    return ((host == rule.host) | host.endswith(f".{rule.host}")) & F.col(
        "path"
    ).startswith(rule.path)


def _with_host_hierarchy(hosts: DataFrame, suffixes: Collection[str]) -> DataFrame:
    """Add the site, domain, suffix and web columns. An IP address is its own domain, with an empty suffix."""
    hosts = hosts.withColumn(
        "site",
        F.regexp_replace(F.substring_index("host", "@", -1), r"\.?(:[0-9]*)?\z", ""),
    )
    is_ip_address = F.col("site").rlike(r"^([0-9.]+|\[.*\])\z")
    suffix = F.substring_index("site", ".", -1)
    domain = F.substring_index("site", ".", -2)
    for num_labels in sorted({entry.count(".") + 1 for entry in suffixes}):
        candidate = F.substring_index("site", ".", -num_labels)
        is_public_suffix = candidate.isin(
            [entry for entry in suffixes if entry.count(".") + 1 == num_labels]
        )
        suffix = F.when(is_public_suffix, candidate).otherwise(suffix)
        domain = F.when(
            is_public_suffix, F.substring_index("site", ".", -num_labels - 1)
        ).otherwise(domain)
    return hosts.withColumns(
        {
            "domain": F.when(is_ip_address, F.col("site")).otherwise(domain),
            "suffix": F.when(is_ip_address, "").otherwise(suffix),
            "web": F.lit(""),
        }
    )


def _sum_counts(df: DataFrame, *keys: str) -> DataFrame:
    return df.groupBy(*keys).agg(
        F.sum("n").cast("double").alias("n"), F.sum("k").cast("double").alias("k")
    )


def _estimate_correlation(level_counts: DataFrame, parent: str) -> float:
    """Estimate the beta-binomial intraclass correlation from overdispersion, by the method of moments.

    For the children of one parent, the expected chi-square is (children - 1) + correlation * scale. A pseudo-group
    with moderate overdispersion acts as a prior when the data are uninformative.
    """
    n, k = F.col("n"), F.col("k")
    parent_stats = (
        level_counts.filter(n > 0)
        .groupBy(parent)
        .agg(
            F.sum(n).alias("n"),
            F.sum(k).alias("k"),
            F.sum(k * k / n).alias("squares"),
            F.sum(n * n).alias("sizes"),
            (F.count("*") - 1).alias("freedom"),
        )
    )
    chi_square = (F.col("squares") - k * k / n) / (k / n * (1 - k / n))
    scale = F.greatest(n - F.col("sizes") / n - F.col("freedom"), F.lit(0.0))
    mixed_groups = parent_stats.filter((k > 1e-9) & (n - k > 1e-9))
    overdispersion, total_scale = mixed_groups.agg(
        F.sum(chi_square - F.col("freedom")), F.sum(scale)
    ).first()
    return round(
        min(
            max(
                ((overdispersion or 0) + 0.5) / ((total_scale or 0) + 5),
                MIN_CORRELATION,
            ),
            0.5,
        ),
        9,
    )


def _wilson_lower_bound(mean: Column, weight: Column, z_score: float) -> Column:
    """Approximate a lower beta quantile with the Wilson score interval, which captures the skew near 0 and 1."""
    correction = z_score**2 / (weight + 1)
    return (
        mean
        + correction / 2
        - F.sqrt(correction * (mean * (1 - mean) + correction / 4))
    ) / (1 + correction)
