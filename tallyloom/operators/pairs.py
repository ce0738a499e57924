"""Pair generation within groups, for results that are inherently pairwise."""

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    ceil,
    col,
    collect_list,
    count,
    explode,
    greatest,
    inline,
    least,
    lit,
    pmod,
    posexplode,
    sequence,
    sort_array,
    struct,
    transform,
    xxhash64,
)

from tallyloom.operators.partitioning import (
    split_groups,
    spread,
    get_shuffle_partitions,
)
from tallyloom.sources.scratch import materialize

BLOCK_SIZE = 256

# Number of member hashes in the MinHash signature that determines a group's partition.
SIGNATURE_SIZE = 4


def meetings(
    df: DataFrame,
    group_cols: Sequence[str],
    member_col: str,
    to_members: Callable[[DataFrame], DataFrame] = lambda df: df,
    block_size: int = BLOCK_SIZE,
) -> DataFrame:
    """Generate each pair of members in a group once, as structs ``high`` and ``low`` ordered by ``member_col``.

    ``to_members`` reduces ``df`` to one row per group and member. Aggregate the result directly: pairs are generated
    after the last shuffle, so they are partially aggregated in the task that produces them.

    Group sizes are checked first. A group that fits in one block is collected into a single row and co-located with
    groups that have similar members, so frequent pairs are emitted by few tasks. A larger group is hashed into
    blocks, and each pair of blocks forms a tile that is shuffled independently.
    In both cases a task holds about two blocks at a time regardless of group size, and no pair is dropped.
    """
    small, large = split_groups(df, group_cols, count("*") > block_size)
    pairs = _pairs_by_group(
        to_members(spread(small, group_cols)), group_cols, member_col
    )
    if large is not None:
        pairs = pairs.unionByName(
            _pairs_by_tile(
                materialize(to_members(large)), group_cols, member_col, block_size
            )
        )
    return pairs


def _member(members: DataFrame, group_cols: Sequence[str], member_col: str) -> Column:
    return struct(member_col, *members.drop(member_col, *group_cols).columns)


def _pairs_by_group(
    members: DataFrame, group_cols: Sequence[str], member_col: str
) -> DataFrame:
    sorted_members = sort_array(
        collect_list(_member(members, group_cols, member_col))
    ).alias("_members")
    groups = _partition_by_minhash(
        members.groupBy(*group_cols).agg(sorted_members), group_cols, member_col
    )
    exploded = groups.select("*", posexplode("_members").alias("_lower", "high"))
    return exploded.select(
        *group_cols, "high", explode(F.slice("_members", 1, col("_lower"))).alias("low")
    )


def _partition_by_minhash(
    df: DataFrame, group_cols: Sequence[str], member_col: str
) -> DataFrame:
    """Range-partition groups evenly by MinHash signature, which also distributes groups that share a hot member.

    The minimum hashes are rehashed so that large groups do not skew the first partitions. Computing the range
    boundaries takes an extra pass, so the groups are materialized first.
    """
    hashes = sort_array(
        transform(col("_members")[member_col], lambda value: xxhash64(value))
    )
    signature = transform(
        F.slice(hashes, 1, SIGNATURE_SIZE), lambda min_hash: xxhash64(min_hash)
    )
    hashed = materialize(df.withColumn("_signature", signature))
    return hashed.repartitionByRange(
        get_shuffle_partitions(df.sparkSession), "_signature", *group_cols
    ).drop("_signature")


def _pairs_by_tile(
    members: DataFrame, group_cols: Sequence[str], member_col: str, block_size: int
) -> DataFrame:
    block_counts = materialize(
        members.groupBy(*group_cols).agg(ceil(count("*") / block_size).alias("_blocks"))
    )
    replicated = members.join(block_counts, list(group_cols)).select(
        *group_cols,
        _member(members, group_cols, member_col).alias("_member"),
        pmod(xxhash64(member_col), "_blocks").alias("_block"),
        explode(sequence(lit(0), col("_blocks") - 1)).alias("_other"),
    )
    tile_coords = {
        "_first_block": least("_block", "_other"),
        "_second_block": greatest("_block", "_other"),
    }
    tile_key = [*group_cols, *tile_coords]
    return (
        spread(replicated.withColumns(tile_coords), tile_key)
        .groupBy(*tile_key)
        .agg(collect_list(struct("_block", "_member")).alias("_members"))
        .select("*", inline("_members").alias("_high_block", "high"))
        .select("*", inline("_members").alias("_low_block", "low"))
        .filter("_first_block = _second_block OR _high_block <> _low_block")
        .filter(col("high")[member_col] > col("low")[member_col])
        .select(*group_cols, "high", "low")
    )
