"""Approximate distinct counts, overlaps, quantiles and heavy hitters using Spark's built-in sketches.

Every sketch has a bounded size and is partially aggregated map-side, so skewed keys cost no more than other keys.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    col,
    collect_list,
    concat,
    count,
    desc,
    explode,
    expr,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union_agg,
    inline,
    isnotnull,
    least,
    lit,
    percentile_approx,
    spark_partition_id,
    struct,
    theta_intersection,
    theta_sketch_agg,
    theta_sketch_estimate,
    theta_union,
    transform,
    trunc,
    unix_date,
)

from tallyloom.plans.games.model import line_points, join_headers
from tallyloom.plans.hosts.model import get_host_events
from tallyloom.sources.warehouse import Table

# 2^13 slots give a standard error of about 1.1%, in at most 8 KB for HyperLogLog and 128 KB for a theta sketch.
HLL_LG_CONFIG_K = 13

# A quantile's rank error is at most the number of values divided by this accuracy.
QUANTILE_ACCURACY = 1000

# Tracking this many keys keeps the count error of a frequent-items sketch below 0.05% of all rows.
TRACKED_KEYS = 10_000

# Number of intermediate groups that map-side frequent-items sketches are merged into before the final merge.
MERGE_GROUPS = 64

ROLLING_WINDOWS = {"approx_weekly": 7, "approx_monthly": 31}
QUANTILES = {"p50": 0.5, "p90": 0.9, "p99": 0.99}

VISITOR_SKETCHES = Table(
    "host_visitor_sketches",
    "month DATE, date DATE, host STRING, hits BIGINT, visitors BINARY",
    key=("date", "host"),
    partition="month",
)


def build_visitor_sketches(events: DataFrame) -> DataFrame:
    """Aggregate events into an exact hit count and a HyperLogLog visitor sketch per host and day."""
    visitors = hll_sketch_agg("user_id", HLL_LG_CONFIG_K).alias("visitors")
    daily_sketches = (
        get_host_events(events)
        .groupBy("date", "host")
        .agg(count("*").alias("hits"), visitors)
    )
    return daily_sketches.withColumn("month", trunc("date", "month"))


def estimate_monthly_visitors(sketches: DataFrame) -> DataFrame:
    """Roll up daily sketches into hits and estimated unique visitors per host and month."""
    visitors = hll_sketch_estimate(hll_union_agg("visitors")).alias("approx_visitors")
    return sketches.groupBy("month", "host").agg(F.sum("hits").alias("hits"), visitors)


def estimate_rolling_visitors(sketches: DataFrame) -> DataFrame:
    """Estimate each host's unique visitors over the 7-day and 31-day windows ending on each sketch's date."""
    host_window = Window.partitionBy("host").orderBy(unix_date("date"))
    estimates = (
        hll_sketch_estimate(
            hll_union_agg("visitors").over(host_window.rangeBetween(1 - days, 0))
        ).alias(name)
        for name, days in ROLLING_WINDOWS.items()
    )
    return sketches.select("host", "date", *estimates)


def estimate_audience_overlap(events: DataFrame, max_hosts: int = 20) -> DataFrame:
    """Estimate the audience union and intersection sizes for each pair of the ``max_hosts`` busiest hosts.

    Only those hosts are broadcast and paired, with one bounded-size sketch per host.
    """
    visits = events.filter("host IS NOT NULL AND user_id IS NOT NULL")
    top_hosts = (
        visits.groupBy("host").count().orderBy(desc("count"), "host").limit(max_hosts)
    )
    audiences = (
        visits.join(broadcast(top_hosts), "host", "left_semi")
        .groupBy("host")
        .agg(theta_sketch_agg("user_id", HLL_LG_CONFIG_K).alias("users"))
        .agg(collect_list(struct("host", "users")).alias("audiences"))
    )
    pairs = audiences.withColumn("a", explode("audiences")).select(
        "a",
        explode(F.filter("audiences", lambda other: other.host > col("a.host"))).alias(
            "b"
        ),
    )
    union_size = theta_sketch_estimate(
        theta_union("a.users", "b.users", HLL_LG_CONFIG_K)
    )
    intersection_size = least(
        theta_sketch_estimate(theta_intersection("a.users", "b.users")), union_size
    )
    return pairs.select("a.host", "b.host", union_size, intersection_size).toDF(
        "host_a", "host_b", "approx_union", "approx_shared"
    )


def estimate_points_quantiles(details: DataFrame, games: DataFrame) -> DataFrame:
    """Estimate the median and upper percentiles of player points per game, by season and team."""
    scores = join_headers(line_points(details.filter("pts IS NOT NULL")), games).filter(
        "season IS NOT NULL"
    )
    estimates = percentile_approx("pts", list(QUANTILES.values()), QUANTILE_ACCURACY)
    quantile_columns = (
        estimates[position].alias(name) for position, name in enumerate(QUANTILES)
    )
    return scores.groupBy("season", "team_id").agg(
        count("*").alias("value_count"), *quantile_columns
    )


def find_heavy_hitters(
    df: DataFrame, columns: Sequence[str], min_share: float = 0.005
) -> DataFrame:
    """Find the values in each of ``columns`` that account for at least ``min_share`` of all rows, in a single scan.

    Values slightly below the threshold are also returned, so that sketch error cannot cause false negatives.
    """
    cutoff = 0.9 * min_share
    partial_sketches = df.groupBy(spark_partition_id() % MERGE_GROUPS).agg(
        count("*").alias("_rows"),
        *(
            expr(f"approx_top_k_accumulate({column}, {TRACKED_KEYS})").alias(column)
            for column in columns
        ),
    )

    def estimate_top_k(column: str) -> Column:
        # No more than 1 / cutoff values can reach the cutoff; twice that leaves room for overestimates.
        top_k = expr(
            f"approx_top_k_estimate(approx_top_k_combine({column}, {TRACKED_KEYS}), {int(2 / cutoff)})"
        )
        return transform(
            top_k,
            lambda entry: struct(
                lit(column), entry["item"].cast("string"), entry["count"]
            ),
        )

    # Group by a constant so the merge never runs on an empty partition, where it would have no sketch to return.
    return (
        partial_sketches.groupBy(lit("all"))
        .agg(
            F.sum("_rows").alias("_rows"),
            concat(*map(estimate_top_k, columns)).alias("candidates"),
        )
        .select(
            "_rows",
            inline("candidates").alias("key_column", "key_value", "approx_events"),
        )
        .filter(
            isnotnull("key_value") & (col("approx_events") >= cutoff * col("_rows"))
        )
        .drop("_rows")
    )
