"""Helpers that build small corpora for the corpus operator tests. All texts are synthetic."""

import re

from tillmark.runtime import create_local_df

WORD_PATTERN = re.compile(r"[^\x20\x09-\x0D]+")
SYLLABLES = ["ka", "lo", "mi", "ren", "tu", "sha", "é", "ßo", "vin", "or"]

EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\r\n\v\f ",
    "\n\n",
    "one",
    "Two words",
    "no break em\u0085next line \x1c\x00 nul",
    "ÄÖÜ İstanbul ǅ ſ K 字字字 😀😀 é",
    "x" * 70_000,
]


def create_documents(spark, rows, extra_schema=""):
    """Create a three-partition DataFrame with `doc_id`, `text` and any columns in `extra_schema`."""
    return create_local_df(
        spark,
        rows,
        f"doc_id long, text string{', ' if extra_schema else ''}{extra_schema}",
    ).repartition(3)


def create_numbered_documents(spark, texts):
    return create_documents(spark, list(enumerate(texts)))


def split_words(text):
    return WORD_PATTERN.findall(text or "")


def ascii_lower(text):
    return (text or "").encode().lower().decode()


def random_words(rng, count):
    return ["".join(rng.choices(SYLLABLES, k=rng.randint(1, 4))) for _ in range(count)]


def random_text(rng, count):
    return " ".join(random_words(rng, count))


def collect_by_id(df):
    return {row.doc_id: row for row in df.collect()}
