"""Prefix trie over conversations, for finding shared prefixes and the tokens saved by computing each only once."""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from dataclasses import dataclass
from itertools import groupby, islice
from operator import itemgetter

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    bit_xor,
    bool_and,
    coalesce,
    col,
    collect_list,
    concat_ws,
    count,
    explode,
    expr,
    first,
    floor,
    lag,
    lead,
    length,
    lit,
    log,
    max_by,
    sequence,
    sha2,
    shiftright,
    sort_array,
    struct,
    unhex,
    when,
    xxhash64,
)

from tablewright.errors import InputError
from tablewright.functions.columns import column, integer_divide
from tablewright.llm.documents import sanitize_text
from tablewright.llm.groups import checkpoint_with_cleanup, with_group_aggregates
from tablewright.llm.subtree_totals import QUEUE_CAPACITY, SubtreeTotals
from tablewright.operators.joins import lookup_join
from tablewright.operators.ranking import with_position
from tablewright.runtime.arrays import Batches

HASH_LANES = ("high", "low")
# The ids of the conversations ending at a node are concatenated in chunks of at most 2 ** PIECE_BITS ids.
PIECE_BITS = 16
DIGESTS_PER_BATCH = 10_000


def normalize_turns(
    conversations: DataFrame,
    id_col: str = "conv_id",
    turn_col: str = "turn",
    role_col: str = "role",
    text_col: str = "text",
    n_tokens: Column | None = None,
) -> DataFrame:
    """Return `conv_id, depth, digest, n_tokens` for every turn, plus a depth-0 root row for each conversation.

    `n_tokens` defaults to the number of code points. Null roles and texts are treated as empty. Null turn numbers sort
    first, ties are broken by role and text, and a duplicate row counts as an additional turn. Only tied turns have their
    text shuffled; all other text, regardless of length, is reduced to its SHA-256 on the map side. A conversation may
    have any number of turns. Rows with a null id are dropped, and other columns are ignored.
    """
    turns = conversations.select(
        struct(
            column(id_col).cast("long").alias("conv_id"), column(turn_col).alias("turn")
        ).alias("place"),
        struct(
            sanitize_text(role_col).alias("role"), sanitize_text(text_col).alias("text")
        ).alias("content"),
        coalesce(
            length(sanitize_text(text_col)) if n_tokens is None else n_tokens, lit(0)
        ).alias("n_tokens"),
    ).filter(col("place.conv_id").isNotNull())
    ties = checkpoint_with_cleanup(turns.groupBy("place").count().filter("count > 1"))
    length_prefixed = concat_ws(
        ":", length("content.role"), "content.role", "content.text"
    )
    hashed = lookup_join(turns, ties, "place").select(
        "place.*",
        when(col("count") > 1, col("content")).alias("tie"),
        unhex(sha2(length_prefixed, 256)).alias("digest"),
        col("n_tokens").cast("long"),
    )
    numbered = with_position(
        checkpoint_with_cleanup(hashed), ["turn", "tie"], by=["conv_id"], name="depth"
    )
    with_root = numbered.withColumn(
        "depth", expr("explode(sequence(if(depth = 1, 0, depth), depth))")
    )
    return checkpoint_with_cleanup(
        with_root.selectExpr(
            "conv_id", "depth", "digest", "if(depth = 0, 0, n_tokens) as n_tokens"
        )
    )


@dataclass(frozen=True)
class PrefixTrie:
    """A trie with one node per distinct conversation prefix, keyed by its smallest member `conv_id` and its `depth`.

    A node's members are the conversations that share its prefix. `nodes` also has `parent_conv_id`, the member count
    `n_convs`, `n_children`, and the subtree totals `n_leaves` and `saved_tokens` (each turn's tokens, counted for all
    but one of its members). `paths` has one row per `member` and `depth`, with the `conv_id`, `n_tokens` and `is_leaf`
    of the node on the member's path, and whether the member `ends` there.
    """

    nodes: DataFrame
    paths: DataFrame

    @classmethod
    def build(
        cls,
        turns: DataFrame,
        fan_out: int = 32,
        band: int = 4096,
        queue_capacity: int = QUEUE_CAPACITY,
    ) -> PrefixTrie:
        """Build the trie from the output of `normalize_turns`. A conversation with only a depth-0 row ends at the root.

        Each shard holds fewer than `fan_out` branches of at most `band` levels. A prefix shared by a third of all
        conversations, a node with a million children and a conversation with a million turns are therefore all spread
        across many tasks. None of the three tuning parameters affects the result. Prefixes are identified by a 128-bit
        fingerprint, which guards against accidental collisions but not adversarial ones. Empty input produces no nodes,
        not even a root.
        """
        if min(fan_out, band) < 2 or queue_capacity < 1:
            raise InputError(
                "a shard needs two branches and two levels, and a queue room for one entry"
            )
        path_nodes = checkpoint_with_cleanup(
            _assign_shards(
                checkpoint_with_cleanup(_build_prefixes(turns, band)), fan_out, band
            )
        )
        saved_tokens = (col("n_convs") - 1) * col("n_tokens")
        node_metrics = {
            "n_leaves": col("is_leaf").cast("long"),
            "saved_tokens": saved_tokens,
        }
        nodes = (
            path_nodes.filter("member = conv_id")
            .withColumns(node_metrics)
            .drop("member", "ends", "is_leaf", "n_tokens")
        )
        totals = SubtreeTotals(list(node_metrics), queue_capacity).of(nodes)
        return cls(
            totals.select(
                "conv_id",
                "node.depth",
                "parent_conv_id",
                "n_convs",
                "n_children",
                *node_metrics,
            ),
            path_nodes.select(
                "member", "node.depth", "conv_id", "n_tokens", "is_leaf", "ends"
            ),
        )

    def reuse(self) -> DataFrame:
        """Return each `conv_id` with its `n_turns`, `n_tokens` and the longest prefix it shares with a smaller id.

        That prefix has `shared_turns` turns and `shared_tokens` tokens, and is shared with conversation `shared_with`,
        which is null if the prefix is empty. Across all conversations, `shared_tokens` sums to the root's
        `saved_tokens`. `is_covered` is true if the conversation is a strict prefix of another, or a duplicate of one
        with a smaller id; dropping all covered conversations removes no nodes from the trie.
        """
        is_shared = (col("conv_id") < col("member")) & (col("depth") > 0)
        shared_depth = when(is_shared, col("depth"))
        by_member = self.paths.groupBy("member").agg(
            F.max("depth").alias("n_turns"),
            F.sum("n_tokens").alias("n_tokens"),
            count(shared_depth).alias("shared_turns"),
            F.sum(when(is_shared, col("n_tokens")).otherwise(0)).alias("shared_tokens"),
            max_by("conv_id", shared_depth).alias("shared_with"),
            bool_and(~col("is_leaf") | (col("conv_id") < col("member"))).alias(
                "is_covered"
            ),
        )
        return by_member.withColumnRenamed("member", "conv_id")

    def end_digests(self) -> DataFrame:
        """Return `conv_id, depth, ends_sha256` for each node where members end, hashing their comma-separated ids.

        The ids are sorted and concatenated in chunks, in parallel. SHA-256 is sequential, so a node's chunks are then
        streamed through a single task, one batch at a time.
        """
        terminal_rows = self.paths.filter("ends").withColumn(
            "piece", shiftright("member", PIECE_BITS)
        )
        joined_ids = array_join(
            sort_array(collect_list("member")).cast("array<string>"), ","
        ).cast("binary")
        chunks = terminal_rows.groupBy("conv_id", "depth", "piece").agg(
            joined_ids.alias("ids")
        )
        sorted_chunks = chunks.repartition("conv_id", "depth").sortWithinPartitions(
            "conv_id", "depth", "piece"
        )
        return sorted_chunks.drop("piece").mapInArrow(
            _digest_pieces, "conv_id long, depth long, ends_sha256 string"
        )


def _build_prefixes(turns: DataFrame, band: int) -> DataFrame:
    """Return every `node` on each `member`'s path from the root, with its `parent`, `stem`, `n_tokens` and `ends`.

    A prefix's fingerprint is the XOR of the hashes of its (depth, turn) pairs. XOR is associative, so the bands of a
    long conversation are aggregated independently and then combined with the XOR of the preceding bands.
    """
    depth = col("depth")
    hashes = {
        lane: when(depth > 0, xxhash64(lit(lane), depth, "digest")).otherwise(0)
        for lane in HASH_LANES
    }
    hashed_turns = turns.withColumns(
        hashes | {"band": integer_divide(depth, band)}
    ).drop("digest")

    conv_window = Window.partitionBy("conv_id").orderBy("band")
    bands = hashed_turns.groupBy("conv_id", "band").agg(
        F.max(depth).alias("last"), *(bit_xor(lane).alias(lane) for lane in HASH_LANES)
    )
    bands = bands.select(
        "conv_id",
        "band",
        when(lead("band").over(conv_window).isNull(), col("last")).alias("n_turns"),
        first(HASH_LANES[0]).over(conv_window).alias("stem"),
        *(
            bit_xor(lane)
            .over(conv_window)
            .bitwiseXOR(col(lane))
            .alias(f"{lane}_before")
            for lane in HASH_LANES
        ),
    )
    band_window = Window.partitionBy("conv_id", "band").orderBy(depth)
    fingerprints = [
        bit_xor(lane).over(band_window).bitwiseXOR(col(f"{lane}_before")).alias(lane)
        for lane in HASH_LANES
    ]
    parent_fingerprints = [
        col("node")[lane].bitwiseXOR(col(lane)).alias(lane) for lane in HASH_LANES
    ]
    return (
        hashed_turns.join(bands, ["conv_id", "band"])
        .withColumn("node", struct(depth.cast("long").alias("depth"), *fingerprints))
        .select(
            col("conv_id").alias("member"),
            "node",
            struct((col("node.depth") - 1).alias("depth"), *parent_fingerprints).alias(
                "parent"
            ),
            "stem",
            "n_tokens",
            depth.eqNullSafe(col("n_turns")).alias("ends"),
        )
    )


def _assign_shards(prefixes: DataFrame, fan_out: int, band: int) -> DataFrame:
    """Add each node's aggregates, its parent's id and tier, and its `shard`: the path's top node in that tier and band.

    A tier holds the nodes whose member count lies between two consecutive powers of `fan_out`, which bounds the number
    of branches per shard.
    """
    aggregates = {
        "conv_id": F.min("member"),
        "n_convs": count("*"),
        "is_leaf": bool_and("ends"),
    }
    aggregated = with_group_aggregates(prefixes, "node", aggregates, "member")
    # Replicate the last node of each band into the next band, so that its child can look it up with `lag`.
    current_band, next_band = (
        integer_divide(col("node.depth") + offset, band) for offset in (0, 1)
    )
    path_nodes = aggregated.withColumn("tier", floor(log(float(fan_out), "n_convs")))
    path_nodes = path_nodes.withColumn(
        "band", explode(sequence(current_band, next_band))
    )
    path_window = Window.partitionBy("member", "band").orderBy("node.depth")
    parent_cols = {
        f"parent_{name}": lag(name).over(path_window) for name in ("conv_id", "tier")
    }
    shard = first("node").over(
        Window.partitionBy("member", "band", "tier").orderBy("node.depth")
    )
    return (
        path_nodes.withColumns(parent_cols)
        .filter(col("band") == current_band)
        .withColumn("shard", shard)
        .drop("band")
    )


def _digest_pieces(batches: Batches) -> Batches:
    def iter_digests() -> Iterator[tuple[int, int, str]]:
        rows = (
            row
            for batch in batches
            for row in zip(*(values.to_pylist() for values in batch.columns))
        )
        for node, chunks in groupby(rows, itemgetter(0, 1)):
            digest = hashlib.sha256(next(chunks)[2])
            for _, _, ids in chunks:
                digest.update(b"," + ids)
            yield *node, digest.hexdigest()

    digests = iter_digests()
    while rows := list(islice(digests, DIGESTS_PER_BATCH)):
        yield pa.record_batch(list(zip(*rows)), ["conv_id", "depth", "ends_sha256"])
