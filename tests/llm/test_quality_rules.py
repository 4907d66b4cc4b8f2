import random
from collections import Counter

from tests.llm.support import (
    EDGE_CASE_TEXTS,
    collect_by_id,
    create_documents,
    create_numbered_documents,
    random_text,
    random_words,
    split_words,
)
from tests.support import get_executed_plan
from tillmark.llm.quality_rules import (
    BASE_POLICY,
    RULES,
    ablate_rules,
    apply_policy,
    build_ledger,
    filter_by_policy,
)
from tillmark.runtime import create_local_df

CLEAN_TEXT = random_text(random.Random(0), 60)
RULE_MASKS = {rule.name: 1 << rule.bit for rule in RULES}

# Synthetic low-quality texts, each keyed by the only rule it violates.
LOW_QUALITY_TEXTS = {
    "too_short": "only nine words stand in this very short line",
    "repeated_passages": f"{CLEAN_TEXT} {CLEAN_TEXT}",
    "symbols": CLEAN_TEXT.replace(" ", "# "),
    "repeated_lines": f"{random_text(random.Random(1), 200)}\n" + "Buy now\n" * 4,
    "capitals": CLEAN_TEXT.upper(),
    "stutter": " ".join(f"{word} {word}" for word in CLEAN_TEXT.split()),
    "few_letters": " ".join(map(str, range(1000, 1040))),
    "odd_word_length": " ".join(word * 12 for word in CLEAN_TEXT.split()),
}


def compute_expected_metrics(text):
    words = split_words(text)
    chars = "".join(words)
    lines = [line for line in (text or "").split("\n") if split_words(line)]
    ngrams = [tuple(words[i : i + 5]) for i in range(len(words) - 4)]
    ngram_counts = Counter(ngrams)
    return {
        "n_words": len(words),
        "word_chars": len(chars),
        "n_symbols": sum(char in "#*$%&|<>" for char in chars),
        "n_dup_lines": len(lines) - len(set(lines)),
        "n_repeat_words": len(
            {
                i + k
                for i, ngram in enumerate(ngrams)
                if ngram_counts[ngram] > 1
                for k in range(5)
            }
        ),
        "n_lines": len(lines),
        "n_letters": sum(map(str.isalpha, chars)),
        "n_capitals": sum(map(str.isupper, chars)),
        "n_stutters": sum(a == b for a, b in zip(words, words[1:])),
    }


def test_metrics_match_python_reference(spark):
    rng = random.Random(0)
    texts = [
        *EDGE_CASE_TEXTS,
        *LOW_QUALITY_TEXTS.values(),
        "a a a a a",
        "a a a a a a",
        "a\r\na\na\n \n ",
        "word " * 100_000,
    ]
    texts += [
        "".join(rng.choices(["a ", "b ", "c\n"], k=rng.randint(4, 60)))
        for _ in range(200)
    ]
    texts.append(" ".join(random_words(rng, 50_000) * 2))
    ledger = collect_by_id(build_ledger(create_numbered_documents(spark, texts)))
    for i, text in enumerate(texts):
        assert {
            name: ledger[i][name] for name in compute_expected_metrics("")
        } == compute_expected_metrics(text)


def test_each_rule_sets_its_own_bit(spark):
    ledger = collect_by_id(
        build_ledger(
            create_numbered_documents(
                spark, [*LOW_QUALITY_TEXTS.values(), CLEAN_TEXT, None]
            )
        )
    )
    assert [ledger[i].failures for i in range(len(ledger))] == [
        *(RULE_MASKS[name] for name in LOW_QUALITY_TEXTS),
        0,
        RULE_MASKS["too_short"],
    ]


def test_values_at_threshold_pass(spark):
    unique_words = [
        f"word{first}{second}" for first in "abcdefgh" for second in "vwxyz"
    ]
    passage = ["one", "two", "three", "four", "five"]
    word_lists = [
        unique_words[:10],
        passage + unique_words + passage,
        passage + unique_words[1:] + passage,
    ]
    ledger = collect_by_id(
        build_ledger(create_numbered_documents(spark, map(" ".join, word_lists)))
    )
    assert [ledger[i].failures for i in range(3)] == [
        0,
        0,
        RULE_MASKS["repeated_passages"],
    ]


def test_policies_apply_to_stored_ledger_without_text_column(spark, tmp_path):
    build_ledger(
        create_numbered_documents(spark, [*LOW_QUALITY_TEXTS.values(), CLEAN_TEXT])
    ).drop("text").write.parquet(str(tmp_path / "ledger"))
    ledger_df = spark.read.parquet(str(tmp_path / "ledger"))
    assert sorted(
        collect_by_id(apply_policy(ledger_df).where("kept AND policy_version = 2"))
    ) == [8]
    assert sorted(
        collect_by_id(
            apply_policy(ledger_df, BASE_POLICY).where("kept AND policy_version = 1")
        )
    ) == list(range(2, 9))


def test_ablation(spark):
    ledger_df = create_local_df(
        spark, [(0,), (0,), (0b001,), (0b011,), (0b111,), (0b100,)], "failures long"
    )
    stats_by_rule = {
        row.rule: tuple(row[1:]) for row in ablate_rules(ledger_df).collect()
    }
    assert stats_by_rule["too_short"] == (3, 1, 3, 0b000, 0b110)
    assert stats_by_rule["repeated_passages"] == (2, 0, 2, 0b001, 0b101)
    assert stats_by_rule["capitals"] == (0, 0, 2, 0, 0)
    assert tuple(ablate_rules(ledger_df, BASE_POLICY).first()) == (
        "too_short",
        3,
        1,
        4,
        0,
        0b010,
    )


def test_filter_preserves_duplicates_and_conflicting_columns_and_computes_metrics_once(
    spark,
):
    rows = [
        (1, CLEAN_TEXT, 5, 6),
        (1, CLEAN_TEXT, 5, 6),
        (None, CLEAN_TEXT, None, None),
        (2, None, 5, 6),
        (3, "short", 5, 6),
    ]
    docs = create_documents(spark, rows, "N_Words int, entry int")
    filtered_df = filter_by_policy(docs)
    assert (
        Counter(map(tuple, filtered_df.collect())) == Counter(rows[:3])
        and filtered_df.columns == docs.columns
    )
    assert (
        get_executed_plan(filter_by_policy(docs)).count(
            "regexp_extract_all(coalesce(text"
        )
        == 1
    )
    assert sorted(
        row.n_words for row in build_ledger(docs).select("n_words").collect()
    ) == [0, 1, 60, 60, 60]


def test_empty_table(spark):
    ledger_df = build_ledger(create_documents(spark, []))
    assert ledger_df.collect() == [] and {
        tuple(row[1:]) for row in ablate_rules(ledger_df).collect()
    } == {(0, 0, 0, 0, 0)}
