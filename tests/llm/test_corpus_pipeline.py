import random
from collections import Counter

import pytest

import corpus_pipeline
from tests.llm.support import EDGE_CASE_TEXTS, collect_by_id, random_text, split_words
from tillmark.llm.tables import SCHEMAS
from tillmark.runtime import create_local_df
from tillmark.sources.published import Output

QUESTION = "Which of the twelve rivers runs north through the old salt valley"


@pytest.fixture
def data_dir(spark, tmp_path):
    create_local_df(spark, [(1, QUESTION)], SCHEMAS["benchmark"]).write.parquet(
        str(tmp_path / "benchmark.parquet")
    )
    return str(tmp_path)


def test_each_stage_consumes_previous_stage_output(spark, data_dir):
    rng = random.Random(0)
    texts = [random_text(rng, 150) for _ in range(30)]
    spam = "BUY$$ NOW$$ " * 20  # Synthetic test data.
    texts += [
        spam,
        None,
        texts[0],
        f"{texts[1]} and more",
        f"{random_text(rng, 60)}. {QUESTION}? {random_text(rng, 60)}",
    ]
    rows = [
        (i, text, "en", "abc"[i % 3], len(text or "")) for i, text in enumerate(texts)
    ]
    create_local_df(spark, rows, SCHEMAS["documents"]).write.parquet(
        f"{data_dir}/documents.parquet"
    )

    sharded_rows = corpus_pipeline.run(spark, data_dir, f"{data_dir}/out").collect()
    folders = [
        Output(spark, f"{data_dir}/out/{name}").folder()
        for name, _ in corpus_pipeline.STAGES
    ]
    filtered_df, deduplicated_df, decontaminated_df, mixed_df = map(
        spark.read.parquet, folders[:4]
    )
    for stage_df in (filtered_df, deduplicated_df, decontaminated_df, mixed_df):
        assert stage_df.columns == ["doc_id", "text", "lang", "source", "n_chars"]
    assert sorted(collect_by_id(filtered_df)) == [*range(30), 32, 33, 34]
    assert (
        sorted(collect_by_id(deduplicated_df))
        == sorted(collect_by_id(decontaminated_df))
        == [*range(30), 34]
    )
    changed_texts = {
        i: row.text
        for i, row in collect_by_id(decontaminated_df).items()
        if row.text != texts[i]
    }
    assert changed_texts == {34: texts[34].replace(QUESTION, "\n")}

    word_counts = Counter()
    for row in mixed_df.collect():
        word_counts[row.source] += len(split_words(row.text))
    # 4,621 words remain before mixing, including the standalone "?". Source a is capped; b and c split the rest 2:1.
    assert word_counts == {"a": 3000, "b": 2621, "c": 1310}
    assert Counter(row[:-1] for row in sharded_rows) == Counter(
        map(tuple, mixed_df.collect())
    )


def test_resumes_after_failure_and_recomputes_on_input_change(
    spark, data_dir, monkeypatch
):
    def append_document(doc_id):
        row = (doc_id, random_text(random.Random(doc_id), 50), "en", "a", 1)
        create_local_df(spark, [row], SCHEMAS["documents"]).write.parquet(
            f"{data_dir}/documents.parquet", mode="append"
        )

    def run_pipeline(last_stage):
        stages = [("first", corpus_pipeline.filter_quality), ("last", last_stage)]
        monkeypatch.setattr(corpus_pipeline, "STAGES", stages)
        ids = sorted(
            row.doc_id
            for row in corpus_pipeline.run(spark, data_dir, f"{data_dir}/out").collect()
        )
        return ids, [
            Output(spark, f"{data_dir}/out/{name}").version() for name, _ in stages
        ]

    append_document(1)
    with pytest.raises(Exception, match="power cut"):
        run_pipeline(
            lambda spark, docs, sf_dir: docs.where(
                "isnull(assert_true(doc_id < 0, 'power cut'))"
            )
        )
    assert (
        run_pipeline(corpus_pipeline.shard)
        == run_pipeline(corpus_pipeline.shard)
        == ([1], [1, 1])
    )
    append_document(2)
    assert run_pipeline(corpus_pipeline.shard) == ([1, 2], [2, 2])
    create_local_df(spark, [(2, "new")], SCHEMAS["benchmark"]).write.parquet(
        f"{data_dir}/benchmark.parquet", mode="append"
    )
    assert run_pipeline(corpus_pipeline.shard) == ([1, 2], [3, 3])


def test_empty_corpus_produces_empty_shards(spark, data_dir):
    create_local_df(spark, [], SCHEMAS["documents"]).write.parquet(
        f"{data_dir}/documents.parquet"
    )
    sharded_df = corpus_pipeline.run(spark, data_dir)
    assert sharded_df.collect() == [] and sharded_df.columns[-1] == "shard"


@pytest.mark.parametrize(("name", "stage"), corpus_pipeline.STAGES)
def test_stages_handle_edge_cases_column_collisions_and_empty_input(
    spark, data_dir, name, stage
):
    long_text = random_text(random.Random(0), 60_000)
    rows = [(i, text, None, None, None) for i, text in enumerate(EDGE_CASE_TEXTS)] + [
        (50, long_text, "en", "a", 1)
    ] * 2
    extra_columns = ["entry", "size", "found", "plan", "epoch", "slot", "new_text"]
    schema = ", ".join(
        [SCHEMAS["documents"], *(f"{column} string" for column in extra_columns)]
    )
    docs = create_local_df(
        spark,
        [
            (*row, *extra_columns)
            for row in [*rows, (None, long_text[:500], "en", "b", 1)]
        ],
        schema,
    )
    all_ids = {*range(len(EDGE_CASE_TEXTS)), 50, None}
    expected_ids = {
        "quality_rules": {50, None},
        "source_mixing": all_ids - {0, 1, 2, 3},
    }.get(name, all_ids)

    result = stage(spark, docs, data_dir)
    assert result.columns == docs.columns + ["shard"] * (name == "sharding")
    assert set(result.select("doc_id", *extra_columns).collect()) == {
        (doc_id, *extra_columns) for doc_id in expected_ids
    }
    assert stage(spark, docs.limit(0), data_dir).collect() == []
