"""Resample sources to target weights by entropy balancing, using only built-in Spark functions.

Among all document sampling rates that meet each source's target word count, entropy balancing
(Hainmueller, 2012) picks those that minimize the relative entropy to one copy per document:

    rate = min(most_copies, exp(tilt * lever))

where ``tilt`` is the source's Lagrange multiplier and ``lever`` is the document's length covariate. The dual
is convex; its gradient is the sampled word count minus the target, and its Hessian is diagonal because each
document belongs to one source. Newton's method solves it with one aggregation per iteration.

Documents from the same source whose sizes are within 1.6 percent form a *stratum* and share a rate.
The iterations read only these strata (at most about 1,700 per source), and no text is shuffled unless
there are too many sources for Spark to broadcast their strata.
"""

from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from threadmart.operators.joins import lookup_join
from threadmart.operators.ordered import OrderedWindowSpec, OrderedGroups
from threadmart.storage.scratch import ScratchSpace, materialize, scratch_space

WORD = r"[^\x20\x09-\x0D]+"
STRATUM_BITS = 7
# Newton's method stops when every source is within half a word or this relative tolerance of its target.
TOLERANCE = 1e-6
MAX_ITERATIONS = 200

_STRATUM_KEYS = ["source", "stratum"]

WeightFunction = Callable[[DataFrame], DataFrame]
"""Adds a non-negative ``weight`` column to a DataFrame of (source, source_size)."""


def weights_by_name(
    weights: Mapping[str | None, float], others: float = 0.0
) -> WeightFunction:
    """Assign weights by source name, defaulting to ``others`` for unlisted sources."""
    cases = [
        F.when(F.col("source").eqNullSafe(name), float(weight))
        for name, weight in weights.items()
    ]
    return lambda sources: sources.withColumn(
        "weight", F.coalesce(*cases, F.lit(float(others)))
    )


def round_robin_weights(weights: Sequence[float]) -> WeightFunction:
    """Assign weights round-robin to sources sorted by code point, nulls last."""

    def assign_weights(sources: DataFrame) -> DataFrame:
        flagged = sources.withColumns(
            {"one": F.lit(1), "unnamed": F.col("source").isNull()}
        )
        numbered = OrderedGroups.of(flagged, "one").annotate(
            OrderedWindowSpec(order=["unnamed", "source"], sums=["one"])
        )
        index = ((F.col("running_one") - 1) % len(weights)).cast("int")
        return numbered.select(
            *sources.columns,
            F.get(F.lit([float(w) for w in weights]), index).alias("weight"),
        )

    return assign_weights


@dataclass(frozen=True)
class Mix:
    """Resamples a corpus to ``volume`` times its word count, allocated across sources by weight.

    Each document is capped at ``most_copies`` copies; a capped source's shortfall is redistributed to the
    others by weight. A document's covariate (``lever``) is ``size ** length_power``. At 1, entropy is measured per
    document, so long documents absorb most of the change and the fewest are dropped or repeated. At 0 it is measured
    per word, which preserves each source's length distribution.

    Null is treated as its own source. Null, empty and blank texts have size 0 and are kept once, unless their source
    has zero weight; long texts are not truncated. A stratum's extra copies are assigned by a null-safe hash of
    id and text, so sampling is deterministic and duplicate rows get the same copy count. Empty input returns
    an empty result, and other columns do not affect sampling.
    """

    weigh: WeightFunction
    volume: float = 1.0
    most_copies: int = 2
    length_power: float = 1.0
    seed: int = 0
    id_column: str = "doc_id"
    text_column: str = "text"
    source_column: str = "source"

    def __post_init__(self) -> None:
        if self.volume < 0 or self.most_copies < 1:
            raise ValueError(
                "The volume cannot be negative, and one copy at least must be allowed"
            )

    def copies(self, documents: DataFrame) -> DataFrame:
        """Return the id, ``source``, ``size``, ``source_size``, ``target``, ``rate`` and ``copies`` of each row."""
        doc_stats = materialize(self._measure(documents, F.col(self.id_column)))
        return _with_copy_counts(doc_stats, self._plan(doc_stats)).select(
            F.col("row").alias(self.id_column),
            "source",
            "size",
            "source_size",
            "target",
            "rate",
            "copies",
        )

    def apply(self, documents: DataFrame) -> DataFrame:
        """Return the resampled corpus with all columns, emitting each row once per copy."""
        with scratch_space() as scratch:
            plan = self._plan(scratch.keep(self._measure(documents, F.lit(True))))
        with_copies = _with_copy_counts(self._measure(documents, F.struct("*")), plan)
        return with_copies.select(
            F.inline(F.array_repeat("row", F.col("copies").cast("int")))
        )

    def _measure(self, documents: DataFrame, payload: Column) -> DataFrame:
        text = F.coalesce(self.text_column, F.lit(""))
        doc_stats = documents.select(
            payload.alias("row"),
            F.col(self.source_column).cast("string").alias("source"),
            F.regexp_count(text, F.lit(WORD)).cast("long").alias("size"),
            (
                F.shiftrightunsigned(
                    F.xxhash64(F.lit(self.seed), self.id_column, text), 11
                )
                / 2.0**53
            ).alias("draw"),
        )
        dropped_bits = F.greatest(F.length(F.bin("size")) - STRATUM_BITS, F.lit(0))
        return doc_stats.withColumn(
            "stratum",
            F.col("size") - F.col("size") % F.pow(2, dropped_bits).cast("long"),
        )

    def _plan(self, doc_stats: DataFrame) -> DataFrame:
        """Compute each stratum's base copy count (``each``) and sampling threshold for an extra copy (``last_draw``)."""
        with scratch_space() as scratch:
            counts = doc_stats.groupBy(*_STRATUM_KEYS).agg(
                F.count("*").alias("documents"), F.sum("size").alias("words")
            )
            covariate = F.when(
                F.col("words") > 0,
                F.pow(F.col("words") / F.col("documents"), self.length_power),
            )
            strata = scratch.keep(counts.withColumn("lever", covariate))
            source_sizes = strata.groupBy("source").agg(
                F.sum("words").alias("source_size")
            )
            sources = self._targets(scratch.keep(self.weigh(source_sizes)))
            solved_strata = lookup_join(
                strata,
                self._solve(strata, sources, scratch),
                ["source"],
                match_nulls=True,
            )
            rounded = scratch.keep(
                _round_copy_counts(solved_strata.withColumn("rate", self._rate()))
            )
            return materialize(
                lookup_join(
                    rounded,
                    _find_sampling_thresholds(doc_stats, rounded),
                    _STRATUM_KEYS,
                    "left",
                    match_nulls=True,
                )
            )

    def _targets(self, sources: DataFrame) -> DataFrame:
        """Allocate targets by water-filling: increase the words per unit of weight until no more sources hit their cap."""
        capacity = F.col("source_size") * float(self.most_copies)
        weight = F.col("weight")
        level = 0.0
        while True:
            is_capped = capacity <= level * weight
            remaining = self.volume * F.sum("source_size") - F.sum(
                F.when(is_capped, capacity).otherwise(0.0)
            )
            next_level = sources.agg(
                F.try_divide(remaining, F.sum(F.when(~is_capped, weight)))
            ).first()[0]
            if next_level is None or next_level <= level:
                return sources.withColumn("target", F.least(capacity, level * weight))
            level = next_level

    def _rate(self) -> Column:
        uncapped_rate = F.exp(F.coalesce(F.col("tilt") * F.col("lever"), F.lit(0.0)))
        is_excluded = (F.col("weight") == 0) | (
            (F.col("target") == 0) & (F.col("source_size") > 0)
        )
        return F.when(is_excluded, 0.0).otherwise(
            F.least(uncapped_rate, F.lit(float(self.most_copies)))
        )

    def _solve(
        self, strata: DataFrame, sources: DataFrame, scratch: ScratchSpace
    ) -> DataFrame:
        """Solve for each source's Lagrange multiplier and add it as ``tilt``.

        The copy cap makes the gradient non-smooth, so each source brackets its root and falls back to bisection
        when a Newton step would leave the bracket. The initial bracket comes from the minimum and maximum covariate.
        """
        tilt, low, high, gradient = (
            F.col(name) for name in ("tilt", "low", "high", "gradient")
        )
        covariate_stats = strata.groupBy("source").agg(
            F.min("lever").alias("least"),
            F.max("lever").alias("greatest"),
            F.try_divide(F.sum(F.col("lever") * F.col("words")), F.sum("words")).alias(
                "usual"
            ),
        )
        log_ratio = F.log(F.try_divide("target", "source_size"))
        bounds = log_ratio / F.col("least"), log_ratio / F.col("greatest")
        is_capped = F.col("target") >= F.col("source_size") * self.most_copies
        state = lookup_join(
            sources, covariate_stats, ["source"], match_nulls=True
        ).select(
            *sources.columns,
            F.when(is_capped, bounds[0])
            .otherwise(log_ratio / F.col("usual"))
            .alias("tilt"),
            F.least(*bounds).alias("low"),
            F.greatest(*bounds).alias("high"),
        )
        sampled_words = self._rate() * F.col("words")
        state_columns = state.columns
        not_converged = F.abs(gradient) > F.greatest(
            TOLERANCE * F.col("target"), F.lit(0.5)
        )
        for _ in range(MAX_ITERATIONS):
            by_source = lookup_join(
                strata, state, ["source"], match_nulls=True
            ).groupBy(*state_columns)
            derivatives = by_source.agg(
                (F.sum(sampled_words) - F.col("target")).alias("gradient"),
                F.sum(
                    F.when(
                        self._rate() < self.most_copies, sampled_words * F.col("lever")
                    )
                ).alias("hessian"),
            )
            derivatives, metrics = scratch.keep_measured(
                derivatives, unsolved=F.count_if(not_converged)
            )
            if not metrics["unsolved"]:
                return derivatives.select(*sources.columns, "tilt")
            bracketed = derivatives.withColumns(
                {
                    "low": F.when(gradient < 0, tilt).otherwise(low),
                    "high": F.when(gradient > 0, tilt).otherwise(high),
                }
            )
            newton_tilt = tilt - F.try_divide(gradient, "hessian")
            next_tilt = F.when(
                (newton_tilt > low) & (newton_tilt < high), newton_tilt
            ).otherwise((low + high) / 2)
            state = bracketed.withColumn(
                "tilt", F.when(not_converged, next_tilt).otherwise(tilt)
            ).select(*state_columns)
        raise ArithmeticError(
            f"The rates have not settled after {MAX_ITERATIONS} steps"
        )


def _round_copy_counts(strata: DataFrame) -> DataFrame:
    """Round each stratum's rate to ``each`` copies per document, plus one more for ``extra`` documents.

    Strata are processed from longest to shortest and the rounding error is carried forward, so each source ends
    up within about one short document of its target. Every document gets the floor or ceiling of its rate.
    """
    # Floating-point sums are order-dependent in their last digits, so round to keep copy counts deterministic.
    rate = F.round("rate", 9).alias("rate")
    sorted_strata = F.sort_array(
        F.collect_list(F.struct("stratum", "documents", "words", rate)), asc=False
    )

    def allocate_copies(acc: Column, stratum: Column) -> Column:
        num_docs = stratum["documents"]
        avg_size = stratum["words"] / stratum["documents"]
        quota = acc["owed"] + stratum["rate"] * stratum["words"]
        min_copies = F.floor(stratum["rate"]) * num_docs
        max_copies = F.ceil(stratum["rate"]) * num_docs
        copies = F.least(
            F.greatest(F.floor(F.try_divide(quota, avg_size) + 0.5), min_copies),
            max_copies,
        )
        return F.struct(
            (quota - copies * avg_size).alias("owed"),
            F.array_append(acc["copies"], copies).alias("copies"),
        )

    initial = F.struct(
        F.lit(0.0).alias("owed"), F.array().cast("array<long>").alias("copies")
    )
    sources = strata.groupBy("source", "source_size", "target").agg(
        sorted_strata.alias("strata")
    )
    sources = sources.withColumn(
        "copies", F.aggregate("strata", initial, allocate_copies)["copies"]
    )
    return sources.select(
        "source", "source_size", "target", F.inline(F.arrays_zip("strata", "copies"))
    ).select(
        "source",
        "source_size",
        "target",
        "strata.*",
        F.expr("copies div strata.documents").alias("each"),
        (F.col("copies") % F.col("strata.documents")).alias("extra"),
    )


def _find_sampling_thresholds(doc_stats: DataFrame, rounded: DataFrame) -> DataFrame:
    """Return the ``extra``-th smallest ``draw`` in each stratum.

    For a stratum of n documents, draws are counted in sqrt(n) buckets and only the bucket containing the threshold is
    sorted, so no task processes more than about sqrt(n) of the stratum's rows.
    """
    quotas = rounded.filter(F.col("extra") > 0).select(
        *_STRATUM_KEYS, "extra", F.ceil(F.sqrt("documents")).alias("slices")
    )
    draws = doc_stats.select(*_STRATUM_KEYS, "draw")
    bucket_id = F.floor(F.col("draw") * F.col("slices"))
    cutoff_buckets = _find_cumulative_cutoff(
        lookup_join(draws, quotas, _STRATUM_KEYS, match_nulls=True).withColumn(
            "slice", bucket_id
        ),
        "slice",
    )
    candidates = lookup_join(
        draws, cutoff_buckets, _STRATUM_KEYS, match_nulls=True
    ).filter(bucket_id == F.col("slice"))
    return _find_cumulative_cutoff(candidates, "draw").select(
        *_STRATUM_KEYS, F.col("draw").alias("last_draw")
    )


def _find_cumulative_cutoff(df: DataFrame, order_column: str) -> DataFrame:
    """Find the ``order_column`` value where each stratum's running count reaches ``extra``, and the ``extra`` remaining there."""
    counts = df.groupBy(*_STRATUM_KEYS, "extra", "slices", order_column).count()
    preceding_count = F.sum("count").over(
        Window.partitionBy(*_STRATUM_KEYS).orderBy(order_column)
    ) - F.col("count")
    return counts.withColumn("extra", F.col("extra") - preceding_count).filter(
        F.col("extra").between(1, F.col("count"))
    )


def _with_copy_counts(doc_stats: DataFrame, plan: DataFrame) -> DataFrame:
    extra_copy = F.when(F.col("draw") <= F.col("last_draw"), 1).otherwise(0)
    return lookup_join(
        doc_stats, plan, _STRATUM_KEYS, "left", match_nulls=True
    ).withColumn("copies", F.col("each") + extra_copy)
