"""Exact deduplication by a tree merge of sorted digest runs, using only Spark SQL expressions.

Each input partition starts as a lane holding sorted runs of digests. Each shuffle merges the lanes whose IDs differ
only in their lowest bits, as in a binomial tree, and splits every run on the same number of additional digest bits.
Each digest range therefore has its own merge tree, run sizes stay bounded, and no single root receives all the data.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    coalesce,
    col,
    collect_list,
    conv,
    count,
    crc32,
    explode,
    flatten,
    get,
    inline_outer,
    lit,
    lower,
    monotonically_increasing_id,
    octet_length,
    posexplode,
    regexp_replace,
    sequence,
    sha2,
    shiftright,
    sort_array,
    spark_partition_id,
    struct,
    substring,
    transform,
    unhex,
    xxhash64,
)

from tablewright.llm.documents import (
    select_id_and_text,
    filter_by_decisions,
    dedup_sort_key,
)
from tablewright.llm.groups import checkpoint_with_cleanup
from tablewright.runtime.sizing import get_num_partitions

# Matches any sequence of ASCII whitespace that is not already a single space.
IRREGULAR_WHITESPACE_PATTERN = r"[\x20\x09-\x0D]{2,}|[\x09-\x0D]"
PREFIX_BITS = 60
RUNS_PER_TASK = 8


def exact_duplicates(
    docs: DataFrame,
    key: str = "doc_id",
    text: str = "text",
    fan_in_bits: int = 4,
    run_entries: int = 20_000,
) -> DataFrame:
    """Find exact duplicates and return `(key, keep_id, group_size, kept, text_sha256, text_hash)` for every row.

    Texts are duplicates if they are identical after collapsing ASCII whitespace to single spaces, without trimming.
    The row with the smallest ID in each group is kept. Entries merge only if their SHA-256, length and an independent
    checksum all match. Each shuffle merges 2 ** `fan_in_bits` lanes into runs of at most about `run_entries` entries.

    Null text is treated as empty, and texts are hashed in full regardless of length. Null IDs sort last. Repeated
    rows all count toward the group size, and exactly one row per group is kept. Empty input returns no rows.
    Other columns are ignored, regardless of their names.
    """
    digests_df = checkpoint_with_cleanup(
        _compute_digests(select_id_and_text(docs, key, text))
    )
    max_lane, max_lane_rows = (
        digests_df.groupBy("lane").count().agg(F.max("lane"), F.max("count")).first()
    )
    lane_bits = (max_lane or 0).bit_length()
    ranges_per_lane = max(
        (max_lane_rows or 0) // run_entries,
        RUNS_PER_TASK * get_num_partitions(docs.sparkSession) >> lane_bits,
    )
    range_bits = ranges_per_lane.bit_length()

    runs_df = _build_sorted_runs(digests_df, range_bits)
    for merged_bits in range(0, lane_bits, fan_in_bits):
        step_bits = min(fan_in_bits, lane_bits - merged_bits)
        range_bits += step_bits
        runs_df = _deduplicate_runs(
            _shuffle_and_merge_runs(runs_df, step_bits, range_bits)
        )

    # Include the source lane in the join key to avoid skew: even the largest group is joined one partition at a time.
    groups_df = runs_df.select(inline_outer("run")).select(
        "digest", "first", "size", explode("lanes").alias("lane")
    )
    return digests_df.join(groups_df, ["digest", "lane"]).select(
        col("id").alias(key),
        col("first.id").alias("keep_id"),
        col("size").alias("group_size"),
        (col("row") == col("first.row")).alias("kept"),
        lower(F.hex("digest.sha256")).alias("text_sha256"),
        "text_hash",
    )


def drop_exact_duplicates(
    docs: DataFrame, key: str = "doc_id", text: str = "text"
) -> DataFrame:
    """Return the rows that `exact_duplicates` marks as kept, with all their columns."""
    return filter_by_decisions(docs, exact_duplicates(docs, key, text), key, text)


def _compute_digests(docs: DataFrame) -> DataFrame:
    digest = struct(
        unhex(sha2("normal", 256)).alias("sha256"),
        octet_length("normal").alias("n_bytes"),
        crc32("normal").alias("checksum"),
    )
    return docs.withColumn(
        "normal", regexp_replace("text", IRREGULAR_WHITESPACE_PATTERN, " ")
    ).select(
        "id",
        xxhash64("text").alias("text_hash"),
        digest.alias("digest"),
        spark_partition_id().alias("lane"),
        monotonically_increasing_id().alias("row"),
    )


def _leading_bits(prefix: Column, num_bits: int) -> Column:
    return shiftright(prefix, PREFIX_BITS - num_bits)


def _build_sorted_runs(digests_df: DataFrame, range_bits: int) -> DataFrame:
    """Collect each lane's distinct digests into sorted runs, deduplicating within partitions before any shuffle."""
    min_sort_key = F.min(dedup_sort_key("id", "row")).alias("first")
    entries_df = digests_df.groupBy("lane", "digest").agg(
        min_sort_key, count("*").alias("size")
    )
    prefix = conv(substring(F.hex("digest.sha256"), 1, PREFIX_BITS // 4), 16, 10).cast(
        "long"
    )
    entry = struct("prefix", "digest", "first", "size", array("lane").alias("lanes"))
    by_range = entries_df.withColumn("prefix", prefix).groupBy(
        "lane", _leading_bits(col("prefix"), range_bits).alias("range")
    )
    return by_range.agg(sort_array(collect_list(entry)).alias("run"))


def _shuffle_and_merge_runs(
    runs_df: DataFrame, step_bits: int, range_bits: int
) -> DataFrame:
    """Split each run into 2 ** `step_bits` digest subranges, then merge the segments by target lane and range."""
    fan_in = 1 << step_bits

    def select_segment(digit: Column) -> Column:
        return F.filter(
            "run",
            lambda entry: _leading_bits(entry.prefix, range_bits) % fan_in == digit,
        )

    segments = transform(sequence(lit(0), lit(fan_in - 1)), select_segment)
    segments_df = runs_df.select(
        "lane", "range", posexplode(segments).alias("digit", "piece")
    ).filter(F.size("piece") > 0)
    shuffle_keys = [
        shiftright("lane", step_bits).alias("lane"),
        (col("range") * fan_in + col("digit")).alias("range"),
    ]
    # Spark sorts struct arrays with a merge sort that detects presorted segments, so this only has to merge them.
    return segments_df.groupBy(*shuffle_keys).agg(
        sort_array(flatten(collect_list("piece"))).alias("run")
    )


def _deduplicate_runs(runs_df: DataFrame) -> DataFrame:
    """Collapse each group of equal digests in a merged run into its first entry, which has the smallest ID."""
    run, group_starts = col("run"), col("heads")

    def is_group_start(position: Column) -> Column:
        return ~get(run, position - 1).digest.eqNullSafe(run[position].digest)

    def slice_group(start: Column, index: Column) -> Column:
        end = coalesce(get(group_starts, index + 1), F.size(run))
        return transform(sequence(start, end - 1), lambda position: run[position])

    def merge_entries(entries: Column) -> Column:
        size = aggregate(entries["size"], lit(0).cast("long"), lambda acc, x: acc + x)
        return (
            entries[0]
            .withField("size", size)
            .withField("lanes", flatten(entries["lanes"]))
        )

    with_starts_df = runs_df.withColumn(
        "heads", F.filter(sequence(lit(0), F.size(run) - 1), is_group_start)
    )
    return with_starts_df.select(
        "lane",
        "range",
        transform(transform(group_starts, slice_group), merge_entries).alias("run"),
    )
