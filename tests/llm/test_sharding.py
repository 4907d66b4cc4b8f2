from collections import Counter
from itertools import pairwise

import pyarrow.parquet as pq
import pytest
import xxhash

from tests.llm.support import EDGE_CASE_TEXTS, create_documents
from tests.support import get_executed_plan
from tillmark.llm.sharding import assign_shards, build_lookup_table, write_shards


def test_slots_are_balanced_across_shards():
    slot_counts = Counter(build_lookup_table(range(64)))
    assert len(slot_counts) == 64 and set(slot_counts.values()) == {1024, 1025}


def test_removing_shard_reassigns_few_other_slots():
    before = build_lookup_table(range(64))
    after = build_lookup_table([shard for shard in range(64) if shard != 17])
    assert 17 not in after
    assert sum(old not in (new, 17) for old, new in zip(before, after)) < 0.02 * len(
        before
    )


@pytest.mark.parametrize(
    ("shards", "size"), [([], 7), ([1, 1], 7), (range(8), 7), ([1], 9), ([1], 1)]
)
def test_lookup_table_rejects_invalid_arguments(shards, size):
    with pytest.raises(ValueError):
        build_lookup_table(shards, size)


def test_assigns_shards_by_hash_slot_without_shuffle(spark):
    def compute_slot(doc_id):
        return (
            int.from_bytes(xxhash.xxh64_digest(str(doc_id).encode(), 42), signed=True)
            % 503
        )

    lookup_table = build_lookup_table([3, 5, 8], 503)
    sharded_df = assign_shards(spark.range(-100, 900).toDF("doc_id"), [8, 3, 5], 503)
    assert sorted(sharded_df.collect()) == [
        (doc_id, lookup_table[compute_slot(doc_id)]) for doc_id in range(-100, 900)
    ]
    assert "BroadcastHashJoin" in get_executed_plan(
        sharded_df
    ) and "hashpartitioning" not in get_executed_plan(sharded_df)


def test_writes_each_row_exactly_once(spark, tmp_path):
    rows = [
        (doc_id, text, 9)
        for doc_id, text in [
            *enumerate(EDGE_CASE_TEXTS),
            (0, None),
            (None, "a"),
            (None, "b"),
        ]
    ]
    docs = create_documents(
        spark, [(*row, "old") for row in rows], "slot int, shard string"
    )
    written_rows = write_shards(
        assign_shards(docs, 4), str(tmp_path / "shards")
    ).collect()
    assert Counter(row[:3] for row in written_rows) == Counter(rows)
    assert len({(row.doc_id, row.shard) for row in written_rows}) == len(
        {row.doc_id for row in written_rows}
    )
    assert {path.name for path in tmp_path.glob("shards/shard=*")} == {
        f"shard={row.shard}" for row in written_rows
    }


def test_document_epochs_are_shuffled_deterministically(spark, tmp_path):
    def write_and_read_ids(dir_name):
        write_shards(
            assign_shards(spark.range(2000).selectExpr("id DIV 2 AS doc_id"), 2),
            str(tmp_path / dir_name),
        )
        return pq.read_table(tmp_path / dir_name)["doc_id"].to_pylist()

    ids = write_and_read_ids("first")
    assert sorted(ids) == [i // 2 for i in range(2000)] and ids == write_and_read_ids(
        "second"
    )
    assert sum(current_id == next_id for current_id, next_id in pairwise(ids)) < 20


def test_empty_table(spark, tmp_path):
    assert (
        write_shards(
            assign_shards(create_documents(spark, []), 4), str(tmp_path / "shards")
        ).collect()
        == []
    )
