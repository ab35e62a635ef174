"""Generate dirty copies of the test tables with nulls, NaNs, malformed text, duplicate rows and skewed keys."""

from __future__ import annotations

import math
import random
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq

# Synthetic, deliberately malformed text.
EDGE_CASE_STRINGS = [
    "",
    " ",
    "\t Mixed Case\N{NO-BREAK SPACE}",
    'say "hi", then; go',
    "line\nbreak",
    "return\r\nand\rmore",
    "back\\slash\\",
    "#hash",
    "a.b_c`d",
    "Ünï ẞ 水漏れ 🙂",
    "～",
    "CAN'T we're soooo lot7a _x_ don’t",
    "20160230T000000",
    "2/29/2016",
    "00000101",
    "2014 # 7 ",
    "4.5\n",
]
EDGE_CASE_NUMBERS = [math.nan, math.inf, -math.inf, 0.0, -0.0, 0.5, -1.0, 5000.0]
CORRUPTION_RATE = 0.02

# Table name -> (non-nullable columns, column to skew so that a third of the rows share one value).
TABLE_SPECS = {
    "claims": (["claim_id"], "zip"),
    "bin_scores": (["claim_id", "split_name"], None),
    "flag_scores": (["claim_id", "target_name"], "claim_id"),
    "lexicon": (["term", "is_stop"], None),
    "houses": (["house_id"], "lot_area"),
    "house_scores": (["house_id", "split_name"], None),
    "uploads": (["upload_id", "sent_at", "file_name", "file_bytes"], None),
    "registry_requests": (
        ["request_id", "requested_at", "request_kind", "model_name"],
        "model_name",
    ),
    "freight_orders": (["order_id"], "ship_country"),
    "freight_lines": (["order_id", "product_id"], "order_id"),
    "products": (["product_id"], None),
    "ratings": (["review_id"], None),
    "events": (["event_id"], "user_id"),
    "embeddings": (["vec_id"], None),
    "lineitem": (["l_orderkey"], "l_orderkey"),
    "orders": (["o_orderkey"], "o_custkey"),
    "customer": (["c_custkey"], None),
    "part": (["p_partkey"], None),
    "supplier": (["s_suppkey"], None),
    "nation": (["n_nationkey", "n_name", "n_regionkey"], None),
    "region": (["r_regionkey", "r_name"], None),
}
# In these tables, rows that share a key (the first column) are exact duplicates.
DUPLICATE_ONLY_TABLES = ("bin_scores", "house_scores")


def _corrupt_value(value, data_type: pa.DataType, rng: random.Random):
    if rng.random() < 0.3:
        return None
    if pa.types.is_string(data_type):
        return rng.choice(EDGE_CASE_STRINGS)
    if pa.types.is_floating(data_type):
        return rng.choice(EDGE_CASE_NUMBERS)
    if pa.types.is_list(data_type) and value:
        return rng.choice(
            [
                [],
                value[:-1],
                [*value[1:], _corrupt_value(value[0], data_type.value_type, rng)],
            ]
        )
    return value


def write_dirty_tables(source_dir: str, target_dir: Path) -> None:
    """Write a dirty copy of every table in `TABLE_SPECS` to `target_dir`."""
    for name, (non_null_cols, skew_col) in TABLE_SPECS.items():
        table = pq.read_table(f"{source_dir}/{name}.parquet")
        rng = random.Random(name)
        rows = table.to_pylist()
        if name in DUPLICATE_ONLY_TABLES:
            rows = list({row[non_null_cols[0]]: row for row in rows}.values())
        for field in table.schema:
            if field.name not in non_null_cols:
                for row in rng.sample(rows[1:], math.ceil(len(rows) * CORRUPTION_RATE)):
                    row[field.name] = _corrupt_value(row[field.name], field.type, rng)
        if skew_col:
            for row in rng.sample(rows, len(rows) // 3):
                row[skew_col] = rows[0][skew_col]
        if name in (*DUPLICATE_ONLY_TABLES, "events"):
            rows += [rows[0]] * (len(rows) // 2) + rng.sample(rows, 50)
        rng.shuffle(rows)
        pq.write_table(
            pa.Table.from_pylist(rows, table.schema), target_dir / f"{name}.parquet"
        )
