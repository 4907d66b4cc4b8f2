import random
import re

import pyarrow as pa
import pytest

from tests.llm.support import (
    EDGE_CASE_TEXTS,
    collect_by_id,
    create_documents,
    create_numbered_documents,
    random_text,
)
from tillmark.llm.chunks import Chunk
from tillmark.llm.secret_scan import RULES, find_secrets, mask_secrets
from tillmark.llm.trigrams import MATCH_ALL, TrigramIndex, trigram_query

# All credentials in this file are fake test data.
EXAMPLES = {
    "assign": "API_Key' : \"not.a.real/value",
    "access": "AKIA" + "X" * 14,
    "hex": "0123456789abcdef",
    "private_key": "-----BEGIN TEST PRIVATE KEY-----\nZZZZ\n-----END TEST PRIVATE KEY-----",
    "github": "ghp_" + "Z" * 36,
    "slack": "xoxb-" + "Z" * 10,
    "stripe": "sk_live_" + "Z" * 16,
    "google": "AIza" + "Z" * 35,
    "jwt": ".".join(["eyJZZZZZZZZ"] * 3),
    "bearer": "Bearer " + "Z" * 20,
    "url_login": "://nobody:nothing@",
}


def candidates(pattern, texts):
    query = trigram_query(pattern)
    return TrigramIndex(Chunk(pa.array(texts)), [query]).candidates(query).tolist()


def test_each_rule_matches_its_example_with_code_point_offsets(spark):
    actual = collect_by_id(
        find_secrets(
            create_numbered_documents(
                spark, [f"é😀 {example} !" for example in EXAMPLES.values()]
            )
        )
    )
    assert [actual[i].secrets for i in range(len(RULES))] == [
        [(kind, 3, 3 + len(EXAMPLES[kind]))] for kind in EXAMPLES
    ]


def test_short_matches_are_dropped_but_still_consume_input(spark):
    texts = [
        "AKIA" + "X" * 13,
        "0123456789abcde",
        "token=elevenchars",
        "token=secret: long.enough.value",
    ]
    assert [
        row.secrets
        for row in find_secrets(create_numbered_documents(spark, texts)).collect()
    ] == [[]] * 4


def test_indexed_scan_matches_full_scan(spark):
    rng = random.Random(0)
    fragments = [
        *EXAMPLES.values(),
        *(example[:-1] for example in EXAMPLES.values()),
        "PASSWD=",
        "ſecret=",
        " ",
        "é\n",
    ]
    texts = [
        *EDGE_CASE_TEXTS,
        *("".join(rng.choices(fragments, k=rng.randint(1, 5))) for _ in range(3000)),
    ]
    texts.append(f"{random_text(rng, 150_000)} {EXAMPLES['access']}")
    for i, row in collect_by_id(
        find_secrets(create_numbered_documents(spark, texts))
    ).items():
        spans = [
            (start, rule_index, end)
            for rule_index, rule in enumerate(RULES)
            for start, end in rule.spans(texts[i] or "")
        ]
        assert row.secrets == [
            (RULES[rule_index].kind, start, end)
            for start, rule_index, end in sorted(spans)
        ]


def test_only_hex_rule_requires_full_scan():
    assert [rule.kind for rule in RULES if trigram_query(rule.regex) == MATCH_ALL] == [
        "hex"
    ]
    texts = ["a token of thanks", "nothing", "My TOKEN = 1", None, "apikey:"]
    assert candidates(RULES[0].regex, texts) == [0, 2, 4]


@pytest.mark.parametrize(
    "pattern",
    [
        *"abc ab?cd (ab|cd)+a a(bc)*d a[bc]{2}d a{2,}bc (abc|d)a ab.cd (?i)AbC (?i:ab)Ck [^a]bcd a\\wcd".split(),
        *"^abc$ (?<=a)bcd ab(?!c)d (ab)\\1c aéb (?i)aÉb (?i)akb (?ai)akb a(b|)c(d|ab){1,2} ab\\nc (?:abc){0}d".split(),
    ],
)
def test_trigram_index_has_no_false_negatives(pattern):
    rng, regex = random.Random(0), re.compile(pattern)
    fragments = [*"abcdkABCé\nK", "ab", "cd", "bc"]
    texts = [
        "".join(rng.choices(fragments, k=rng.randint(1, 7))) for _ in range(20_000)
    ]
    matching_indices = {i for i, text in enumerate(texts) if regex.search(text)}
    assert matching_indices and matching_indices <= set(candidates(regex, texts))


def test_masking_merges_overlaps_and_preserves_edge_case_rows(spark):
    text_with_secrets = f"é token={EXAMPLES['hex']}xyz, {EXAMPLES['access']}."
    rows = [
        (None, text, 0, "old")
        for text in (text_with_secrets, text_with_secrets, "clean", None)
    ]
    masked_df = mask_secrets(
        find_secrets(create_documents(spark, rows, "n_chars long, secrets string"))
    )
    expected = [
        (None, None, 0),
        (None, "clean", 0),
        *[(None, "é [SECRET], [SECRET].", 21)] * 2,
    ]
    assert masked_df.orderBy("text").collect() == expected


def test_empty_table(spark):
    assert find_secrets(create_documents(spark, [])).collect() == []
