"""Exact set-similarity join on a minimum number of shared members.

A naive self-join on member would produce every pair if one member belonged to all sets. This uses the
prefix filter of Chaudhuri et al., "A Primitive Operator for Similarity Joins in Data Cleaning"
(2006). To share t members, two sets must share one that is not among the t - 1 most frequent of
either. Those t - 1 (the suffix) are therefore excluded from candidate generation, and are only
looked up to verify the pairs generated by the remaining members (the prefix).
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from threadmart.operators.joins import lookup_join
from threadmart.operators.ranking import top_n_per_key
from threadmart.storage.scratch import materialize

# The sets containing a member are split into blocks of about this size; each join key covers one pair of blocks.
BLOCK_SIZE = 256


def find_overlapping_sets(memberships: DataFrame, min_overlap: int) -> DataFrame:
    """Given (owner, member) rows, return (a, b, size_a, size_b, shared) for owners a < b that meet ``min_overlap``."""
    memberships = materialize(memberships.distinct())
    member_counts = (
        memberships.groupBy("member")
        .agg(F.count("*").alias("reach"))
        .filter(F.col("reach") > 1)
    )
    shared_memberships = materialize(
        lookup_join(memberships, member_counts, ["member"])
    )
    frequent_members = top_n_per_key(
        shared_memberships, ["owner"], [F.desc("reach"), "member"], min_overlap - 1
    )
    suffixes = frequent_members.groupBy("owner").agg(
        F.collect_list("member").alias("held_back")
    )
    set_sizes = memberships.groupBy("owner").agg(F.count("*").alias("size"))
    owners = materialize(
        set_sizes.join(suffixes, "owner", "left").withColumn(
            "held_back", F.coalesce("held_back", F.array())
        )
    )

    prefix_members = lookup_join(shared_memberships, owners, ["owner"]).filter(
        ~F.array_contains("held_back", F.col("member"))
    )
    candidates = _count_shared_members(
        prefix_members.select("owner", "member", "reach")
    )
    for side in ("a", "b"):
        candidates = lookup_join(
            candidates, owners.toDF(side, f"size_{side}", f"held_back_{side}"), [side]
        )

    # A suffix member is known to be in its own set, so only its membership in the other set needs a lookup.
    def build_lookup_keys(side: str, other_side: str) -> Column:
        suffix_diff = F.array_except(f"held_back_{side}", f"held_back_{other_side}")
        return F.transform(
            suffix_diff,
            lambda member: F.struct(
                F.col(other_side).alias("owner"), member.alias("member")
            ),
        )

    pair_columns = ["a", "b", "size_a", "size_b"]
    known_overlap = F.col("met") + F.array_size(
        F.array_intersect("held_back_a", "held_back_b")
    )
    lookup_keys = F.concat(build_lookup_keys("a", "b"), build_lookup_keys("b", "a"))
    lookups = candidates.select(
        *pair_columns, known_overlap.alias("certain"), F.inline_outer(lookup_keys)
    )
    return (
        lookup_join(lookups, shared_memberships, ["owner", "member"], "left")
        .groupBy(*pair_columns)
        .agg((F.max("certain") + F.count("reach")).alias("shared"))
        .filter(F.col("shared") >= min_overlap)
    )


def _count_shared_members(prefix_members: DataFrame) -> DataFrame:
    """Count the prefix members shared by owners a < b, salting the join to limit the pairs per join key."""
    num_blocks = F.ceil(F.col("reach") / BLOCK_SIZE)
    owner_block = F.pmod(F.xxhash64("owner"), num_blocks)
    all_blocks = F.explode(F.sequence(F.lit(0).cast("long"), num_blocks - 1))
    left = prefix_members.select(
        F.col("owner").alias("a"),
        "member",
        owner_block.alias("row"),
        all_blocks.alias("column"),
    )
    right = prefix_members.select(
        F.col("owner").alias("b"),
        "member",
        all_blocks.alias("row"),
        owner_block.alias("column"),
    )
    # Salting only distributes the work if both sides are shuffled, so force a sort-merge join over a broadcast.
    pairs = (
        left.hint("merge")
        .join(right, ["member", "row", "column"])
        .filter(F.col("a") < F.col("b"))
    )
    return pairs.groupBy("a", "b").agg(F.count("*").alias("met"))
