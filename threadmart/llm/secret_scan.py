"""Detect credentials in text using only built-in Spark functions, without a shuffle.

Regex rules detect secrets with a known format. Other secrets are detected by their high
entropy: every run of a character class is a candidate, and it is reported if the Shannon
entropy of any sliding window reaches the class's threshold. The sliding window catches keys
embedded in low-entropy text and lets one threshold work for all run lengths.
"""

import math
import operator
import re
import string
from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


@dataclass(frozen=True)
class Rule:
    """Reports the leftmost non-overlapping matches of a Java regex ``pattern``. Matches must be non-empty.

    Each span covers the full match. It is dropped if the secret, captured by ``group``, is under ``shortest`` characters.
    """

    kind: str
    pattern: str
    group: int = 0
    shortest: int = 1


@dataclass(frozen=True)
class CharacterClass:
    """Flags runs of ``alphabet`` in which ``window`` consecutive characters reach ``bits`` of entropy per character."""

    kind: str
    alphabet: str
    window: int
    bits: float


RULES = (
    Rule(
        "assign",
        r"""(?i)(password|passwd|secret|token|api_?key)["']? *[:=] *["']?([A-Za-z0-9+/_.=-]+)""",
        2,
        6,
    ),
    Rule("access", "AKIA[A-Z0-9]{16,}"),
    Rule("hex", "[0-9a-f]{24,}"),
)

# About 95% of random windows reach each threshold, so nearly every longer key is detected.
CHARACTER_CLASSES = (
    CharacterClass("entropy_hex", string.hexdigits, 20, 3.0),
    CharacterClass("entropy_base36", string.ascii_uppercase + string.digits, 20, 3.5),
    CharacterClass(
        "entropy_base64", string.ascii_letters + string.digits + "+/_-", 24, 4.0
    ),
)

# Java regexes for high-entropy candidates that are known false positives.
ALLOWLIST_PATTERNS = (
    r"^[0-9]+$",
    r"^[0-9A-Fa-f]{8}(-[0-9A-Fa-f]{4}){3}-[0-9A-Fa-f]{12}$",  # a UUID
    r"^sha(1|256|384|512)-",  # a Subresource Integrity hash
    r"(?i)example|placeholder|changeme|abcdefgh|01234567|12345678",
    r"^(?:[A-Z]?[a-z]{2,}+|[/_-][a-z0-9]{0,4}+(?![A-Za-z0-9])|[/_-])++$",  # words, identifiers and paths
    r"^[A-Z_]+$",
)


def scan_secrets(
    documents: DataFrame,
    rules: Sequence[Rule] = RULES,
    char_classes: Sequence[CharacterClass] = CHARACTER_CLASSES,
    allowed: Sequence[str] = ALLOWLIST_PATTERNS,
    text_column: str = "text",
) -> DataFrame:
    """Add a ``secrets`` array of (kind, start, end, entropy) spans, with end-exclusive code point offsets.

    Spans are sorted by start, then by kind in the order given. ``entropy`` is the maximum window entropy, or
    null for rule matches. A high-entropy run is dropped if an earlier span covers it or it contains a match
    for an ``allowed`` pattern; rule matches are always kept.

    Null and empty texts have no secrets, and long texts are not truncated. Rows are scanned independently, so
    duplicates are kept and empty input stays empty. An existing ``secrets`` column is replaced; others pass through.
    """
    text = F.coalesce(text_column, F.lit(""))
    span_arrays = [
        _find_rule_spans(text, rule, rank) for rank, rule in enumerate(rules)
    ]
    if char_classes:
        # Most texts have no long run of any class, so prefilter with one regex that covers all classes.
        prefilter = _build_run_pattern(
            "".join(c.alphabet for c in char_classes),
            min(c.window for c in char_classes),
        )
        entropy_spans = [
            _find_entropy_spans(text, c, allowed, rank)
            for rank, c in enumerate(char_classes, len(rules))
        ]
        span_arrays.append(
            F.when(text.rlike(prefilter), F.concat(*entropy_spans)).otherwise(F.array())
        )
    spans = _let(F.sort_array(F.concat(*span_arrays)), _drop_covered_spans)
    return documents.withColumn(
        "secrets",
        F.transform(
            spans,
            lambda s: F.struct(
                *[s[name].alias(name) for name in ("kind", "start", "end", "entropy")]
            ),
        ),
    )


def max_window_entropy(run: Column, alphabet: str, window: int) -> Column:
    """Return the maximum sliding-window entropy, in bits per character, of a ``run`` at least ``window`` characters long.

    With character counts c, a window's entropy is log w - sum(c log c) / w. Each step changes two counts and updates
    the sum incrementally, so its cost is independent of the window size.
    """
    terms = [count * math.log2(count) if count else 0.0 for count in range(window + 2)]
    term_deltas = F.lit(
        [current - previous for previous, current in zip(terms, terms[1:])]
    )

    def scan_windows(symbols: Column) -> Column:
        def advance_window(state: Column, incoming: Column) -> Column:
            counts = state["counts"]
            outgoing = F.coalesce(F.get(symbols, state["seen"] - window), F.lit(-1))
            decrement = F.when(
                outgoing >= 0, F.get(term_deltas, F.get(counts, outgoing) - 1)
            ).otherwise(0.0)
            delta = F.when(
                incoming != outgoing,
                F.get(term_deltas, F.get(counts, incoming)) - decrement,
            ).otherwise(0.0)
            total = state["total"] + delta
            return _window_state(
                F.transform(
                    counts,
                    lambda n, i: n
                    + (i == incoming).cast("int")
                    - (i == outgoing).cast("int"),
                ),
                state["seen"] + 1,
                total,
                F.when(state["seen"] + 1 >= window, F.least(state["least"], total)),
            )

        initial = _window_state(
            F.array_repeat(F.lit(0), len(alphabet)),
            F.lit(0),
            F.lit(0.0),
            F.lit(None).cast("double"),
        )
        return F.aggregate(
            symbols,
            initial,
            advance_window,
            lambda state: F.round(math.log2(window) - state["least"] / window, 6),
        )

    return _let(
        F.transform(
            F.regexp_extract_all(run, F.lit("."), 0),
            lambda c: F.instr(F.lit(alphabet), c) - 1,
        ),
        scan_windows,
    )


def _window_state(
    counts: Column, num_seen: Column, total: Column, min_total: Column
) -> Column:
    return F.struct(
        counts.alias("counts"),
        num_seen.alias("seen"),
        total.alias("total"),
        min_total.alias("least"),
    )


def _let(value: Column, body: Callable[[Column], Column]) -> Column:
    """Return ``body(value)``, evaluating ``value`` only once even if a lambda in ``body`` uses it for every element."""
    return F.transform(F.array(value), lambda bound: body(bound))[0]


def _prefix_scan(values: Column, combine: Callable[[Column, Column], Column]) -> Column:
    """Compute running sums or maxima, doubling the stride each pass. Appending to an array would take quadratic time."""

    def apply_pass(acc: Column, level: Column) -> Column:
        stride = F.pow(2, level).cast("int")
        return F.transform(
            acc, lambda x, i: combine(x, F.coalesce(F.get(acc, i - stride), F.lit(0)))
        )

    return _let(
        values,
        lambda array: F.aggregate(
            F.sequence(F.lit(0), F.floor(F.log2(F.size(array)))), array, apply_pass
        ),
    )


def _find_matches(text: Column, rule: Rule) -> Column:
    """Return (start, end, secret) for each rule match. Offsets are derived from cumulative match and gap lengths."""
    pattern = F.lit(rule.pattern)

    def make_offsets(match: Column, end: Column) -> Column:
        return F.struct((end - F.length(match)).alias("start"), end.alias("end"))

    def with_offsets(matches: Column) -> Column:
        lengths = F.zip_with(
            F.split(text, rule.pattern),
            matches,
            lambda gap, match: F.length(gap) + F.length(match),
        )
        offsets = F.zip_with(matches, _prefix_scan(lengths, operator.add), make_offsets)
        secrets = (
            F.regexp_extract_all(text, pattern, rule.group) if rule.group else matches
        )
        return F.zip_with(
            offsets, secrets, lambda span, secret: span.withField("secret", secret)
        )

    candidates = _let(F.regexp_extract_all(text, pattern, 0), with_offsets)
    valid_matches = F.filter(
        candidates, lambda match: F.length(match["secret"]) >= rule.shortest
    )
    return F.when(text.rlike(rule.pattern), valid_matches).otherwise(F.array())


def _make_span(match: Column, rank: int, kind: str, entropy: Column) -> Column:
    return F.struct(
        match["start"].cast("long").alias("start"),
        F.lit(rank).alias("rank"),
        F.lit(kind).alias("kind"),
        match["end"].cast("long").alias("end"),
        entropy.cast("double").alias("entropy"),
    )


def _build_run_pattern(alphabet: str, min_length: int) -> str:
    char_pattern = f"[{re.escape(''.join(sorted(set(alphabet))))}]"
    return f"(?<!{char_pattern}){char_pattern}{{{min_length},}}"


def _find_rule_spans(text: Column, rule: Rule, rank: int) -> Column:
    return F.transform(
        _find_matches(text, rule),
        lambda match: _make_span(match, rank, rule.kind, F.lit(None)),
    )


def _find_entropy_spans(
    text: Column, char_class: CharacterClass, allowed: Sequence[str], rank: int
) -> Column:
    def score_run(run: Column) -> Column:
        return _make_span(
            run,
            rank,
            char_class.kind,
            max_window_entropy(run["secret"], char_class.alphabet, char_class.window),
        )

    runs = _find_matches(
        text,
        Rule(
            char_class.kind, _build_run_pattern(char_class.alphabet, char_class.window)
        ),
    )
    if allowed:
        runs = F.filter(
            runs,
            lambda run: ~run["secret"].rlike(
                "|".join(f"(?:{pattern})" for pattern in allowed)
            ),
        )
    return F.filter(
        F.transform(runs, score_run), lambda span: span["entropy"] >= char_class.bits
    )


def _drop_covered_spans(spans: Column) -> Column:
    def filter_spans(running_max_ends: Column) -> Column:
        def should_keep(span: Column, i: Column) -> Column:
            return span["entropy"].isNull() | (
                span["end"] > F.coalesce(F.get(running_max_ends, i - 1), F.lit(0))
            )

        return F.filter(spans, should_keep)

    return _let(_prefix_scan(spans["end"], F.greatest), filter_spans)
