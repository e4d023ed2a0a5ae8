"""Test sharding by sampled range boundaries: balance, contiguous slots, hot keys and output files."""

import random
import zlib
from collections import Counter, defaultdict

import numpy as np
import pyarrow.parquet as pq
from pyspark.sql import functions as F

from farpoint.llm import queries
from farpoint.llm.sharding import assign_shards, pack_ranges, stored_size, write_shards
from tests.comparison import assert_same_rows, collect_rows
from tests.llm.conftest import CONFLICTING_COLUMN_NAMES
from tests.llm.support import EDGE_CASE_TEXTS, read_table_rows


def assert_contiguous_slots(rows) -> None:
    slots_by_shard = defaultdict(list)
    for row in rows:
        slots_by_shard[row.shard].append(row.slot)
    assert all(
        sorted(slots) == list(range(len(slots))) for slots in slots_by_shard.values()
    )


def sum_bytes_per_shard(rows, n_shards: int) -> np.ndarray:
    return np.bincount(
        [row.shard for row in rows], [row.size for row in rows], n_shards
    )


def test_splits_hot_key_and_colocates_small_groups(table):
    rng = random.Random(0)
    rows = [
        (i, "hot" if i % 3 == 0 else str(i // 5), int(rng.lognormvariate(5, 0.7)))
        for i in range(30_000)
    ]
    records_df = table("doc_id bigint, text string, size bigint", rows)
    sharded_rows = assign_shards(records_df, 8, F.col("size")).collect()
    assert_contiguous_slots(sharded_rows)
    sizes = sum_bytes_per_shard(sharded_rows, 8)
    assert (
        len(sharded_rows) == len(rows) and np.abs(sizes / sizes.mean() - 1).max() < 0.03
    )
    shards_per_key = Counter(
        text for text, _ in {(row.text, row.shard) for row in sharded_rows}
    )
    assert shards_per_key.pop("hot") >= 3 and set(shards_per_key.values()) == {1}
    assert sorted(
        assign_shards(records_df.repartition(3), 8, F.col("size")).collect()
    ) == sorted(sharded_rows)


def test_oversized_range_leaves_no_shard_empty():
    assert pack_ranges(np.array([1, 1, 1, 1, 100, 1]), 4).tolist() == [0, 0, 0, 1, 2, 3]
    assert pack_ranges(np.array([100, 1, 1, 1, 1, 1, 1]), 4).tolist() == [
        0,
        1,
        1,
        2,
        2,
        3,
        3,
    ]
    assert pack_ranges(np.array([5, 5]), 4).tolist() == [0, 1]


def test_edge_case_rows_are_sharded_and_written_in_slot_order(documents, tmp_path):
    rows = [*enumerate(EDGE_CASE_TEXTS), (None, None), *[(3, "a")] * 5]
    sharded_df = assign_shards(documents(rows), 3, stored_size(F.col("text")))
    assert_same_rows(
        [row[:-2] for row in collect_rows(sharded_df)],
        [(*row, *CONFLICTING_COLUMN_NAMES) for row in rows],
    )

    write_shards(sharded_df, f"{tmp_path}/shards", records_per_file=3)
    files_by_shard = [
        sorted(tmp_path.glob(f"shards/shard={shard}/*/*.parquet")) for shard in range(3)
    ]
    slots_by_shard = [
        [slot for path in paths for slot in pq.read_table(path)["slot"].to_pylist()]
        for paths in files_by_shard
    ]
    assert all(
        slots and slots == list(range(len(slots))) for slots in slots_by_shard
    ) and sum(map(len, slots_by_shard)) == len(rows)


def test_empty_input(documents):
    assert assign_shards(documents([]), 3, stored_size(F.col("text"))).collect() == []


def test_manifest_lists_all_documents_in_balanced_shards(spark, corpus_dir):
    encoded_texts = {
        row["doc_id"]: row["text"].encode()
        for row in read_table_rows(corpus_dir, "documents")
    }
    rows = queries.document_shards(spark, corpus_dir).collect()
    expected = [
        (doc_id, len(data) + 16, zlib.crc32(data), "bytes", None)
        for doc_id, data in encoded_texts.items()
    ]
    assert_same_rows([(*row[:4], row.grown_shard) for row in rows], expected)
    assert_contiguous_slots(rows)
    sizes = sum_bytes_per_shard(rows, 40)
    assert len(sizes) == 40 and np.abs(sizes - sizes.mean()).max() <= max(
        row.size for row in rows
    )
