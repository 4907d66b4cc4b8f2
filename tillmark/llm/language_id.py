"""Two-stage language identification: predict the language family, then the language within that family.

Both stages use one-vs-one voting of linear SVMs over hashed byte n-grams of the full text. A classifier that only
separates two related languages can focus on the n-grams that distinguish them. The classifiers are independent, so
each is trained in its own task.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from itertools import combinations

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    col,
    count_distinct,
    isnotnull,
    lit,
    row_number,
)

from tillmark.llm.boosting import sigmoid
from tillmark.llm.chunks import Chunk, scan_texts
from tillmark.llm.frames import (
    settle,
    sampling_fraction,
    hash_to_uniform,
    with_struct_fields,
)
from tillmark.llm.svm import fit_linear_svm, vote_one_vs_one
from tillmark.runtime import create_local_df

UNDETERMINED = "und"
LETTER_PATTERN = r"\p{L}"

# ISO 639-1 codes by language family. An unlisted language is treated as its own family.
FAMILIES = {
    "germanic": "af da de en is nb nl nn no sv".split(),
    "romance": "ca es fr gl it pt ro".split(),
    "slavic": "be bg bs cs hr mk pl ru sk sl sr uk".split(),
    "baltic": "lt lv".split(),
    "finnic": "et fi".split(),
    "turkic": "az kk tr uz".split(),
    "indo-aryan": "bn gu hi mr ne pa ur".split(),
    "malayic": "id ms".split(),
}

MAX_ROWS_PER_LANGUAGE = 1500
MAX_LANGUAGES, MAX_MACHINES = 1024, 4096
FEATURE_BITS = 12
LONGEST_GRAM = 4
SVM_COST = 1000.0

# Maps a margin of 1, the SVM's target margin on training rows, to a confidence of 98%.
CONFIDENCE_SLOPE = 4.0

# Translation table that replaces non-letter ASCII characters with spaces before n-gram extraction.
LETTERS_ONLY = bytes(
    byte if byte > 127 or chr(byte).isalpha() else 32 for byte in range(256)
)

LanguageGroup = tuple[str, ...]


@dataclass(frozen=True)
class LanguageModel:
    """Languages grouped by family, with one weight vector per family pair and per language pair within a family."""

    families: list[LanguageGroup]
    between: np.ndarray
    within: list[np.ndarray]

    def predict(self, chunk: Chunk) -> list:
        languages = np.full(len(chunk), UNDETERMINED, object)
        scores = np.zeros(len(chunk))
        if self.families:
            features = ngram_profiles(chunk)
            has_letter = pc.match_substring_regex(chunk.texts, LETTER_PATTERN).to_numpy(
                zero_copy_only=False
            )
            family_ids, family_margins = vote_one_vs_one(
                features @ self.between.T, len(self.families)
            )
            for family_id, (family, weights) in enumerate(
                zip(self.families, self.within)
            ):
                mask = has_letter & (family_ids == family_id)
                language_ids, margins = vote_one_vs_one(
                    features[mask] @ weights.T, len(family)
                )
                languages[mask] = np.array(family, object)[language_ids]
                scores[mask] = sigmoid(
                    CONFIDENCE_SLOPE * family_margins[mask]
                ) * sigmoid(CONFIDENCE_SLOPE * margins)
        return [languages, scores.round(6)]


def fit_language_model(
    docs: DataFrame,
    families: Mapping[str, Sequence[str]] = FAMILIES,
    max_rows: int = MAX_ROWS_PER_LANGUAGE,
) -> LanguageModel:
    """Fit a model that predicts `lang` from `text` on a deterministic sample of up to `max_rows` rows per language.

    Rows with a null `lang` or no letters are ignored, and rows with the same id are deduplicated. Without training
    data, the model predicts `UNDETERMINED` for every text.
    """
    examples = settle(_sample_per_language(docs, max_rows))
    family_by_language = {
        language: (name,)
        for name, languages in families.items()
        for language in languages
    }
    languages_by_family: dict[object, list[str]] = {}
    for (language,) in sorted(examples.select("lang").distinct().collect()):
        languages_by_family.setdefault(
            family_by_language.get(language, language), []
        ).append(language)
    groups = [tuple(languages) for languages in languages_by_family.values()]

    class_sets = [groups, *([(language,) for language in group] for group in groups)]
    pairs_per_set = [list(combinations(classes, 2)) for classes in class_sets]
    if sum(map(len, pairs_per_set)) > MAX_MACHINES:
        raise ValueError(
            f"the model would need over {MAX_MACHINES} machines; group the languages into families"
        )
    weights = _train_pairwise_classifiers(
        examples, [pair for pairs in pairs_per_set for pair in pairs], max_rows
    )
    between, *within = np.split(
        weights, np.cumsum([len(pairs) for pairs in pairs_per_set])[:-1]
    )
    return LanguageModel(groups, between, within)


def identify_language(docs: DataFrame, model: LanguageModel) -> DataFrame:
    """Add `lang_pred` and its confidence `score` (0 to 1) in a single scan with no shuffle.

    Predictions use the full text and no other column. Null, empty and letter-free texts get "und" with score 0. Vote
    ties are broken by margin, then alphabetically. Null ids and duplicate rows pass through, and empty input gives
    empty output. Other columns are preserved unless an output column overwrites them.
    """
    return with_struct_fields(
        docs, scan_texts(model.predict, "lang_pred string, score double")
    )


def ngram_profiles(chunk: Chunk) -> np.ndarray:
    """Return a unit feature vector per text: the square roots of the relative frequencies of its hashed n-grams."""
    lowercased = Chunk(pc.utf8_lower(chunk.texts))
    data = np.frombuffer(lowercased.raw.translate(LETTERS_ONLY), np.uint8)
    row_offsets = np.repeat(np.arange(len(chunk)) << FEATURE_BITS, lowercased.sizes + 1)
    counts = np.zeros(len(chunk) << FEATURE_BITS)

    # Spaces are only allowed at either end of an n-gram, so it never crosses a word or text boundary.
    ngrams = data[:-1].astype(np.uint32)
    in_word = data[:-1] != 32
    for n in range(1, LONGEST_GRAM + 1):
        if n > 1:
            ngrams = ngrams[: len(data[n - 1 :])] << 8 | data[n - 1 :]
            in_word = (
                ngrams != 0x2020
                if n == 2
                else in_word[: len(ngrams)] & (ngrams & 0xFF00 != 0x2000)
            )
        flat_indices = row_offsets[: len(ngrams)] + (
            ngrams * np.uint32(0x9E3779B1) >> 32 - FEATURE_BITS
        )
        counts += np.bincount(flat_indices, in_word, len(counts))
    counts = counts.reshape(len(chunk), -1)
    return np.sqrt(counts / np.maximum(counts.sum(axis=1, keepdims=True), 1))


def _sample_per_language(docs: DataFrame, max_rows: int) -> DataFrame:
    """Sample up to `max_rows` randomly ranked n-gram profiles per language, downsampling before ranking."""
    valid_docs = docs.select("doc_id", "text", "lang").where(
        isnotnull("lang") & col("text").rlike(LETTER_PATTERN)
    )
    doc_counts = (
        valid_docs.groupBy("lang")
        .agg(count_distinct("doc_id"))
        .limit(MAX_LANGUAGES + 1)
        .collect()
    )
    if len(doc_counts) > MAX_LANGUAGES:
        raise ValueError(f"found over {MAX_LANGUAGES} values of lang")
    rates = [
        (language, sampling_fraction(count, max_rows)) for language, count in doc_counts
    ]
    with_rate = valid_docs.join(
        broadcast(
            create_local_df(docs.sparkSession, rates, "lang string, rate double")
        ),
        "lang",
    )
    sampled = with_rate.withColumn(
        "draw", hash_to_uniform(lit("language"), "doc_id")
    ).where("draw < rate")
    deduplicated = sampled.groupBy("lang", "draw").agg(F.min("text").alias("text"))
    profiles = deduplicated.select("lang", "draw", _profile_column().alias("profile"))
    ranked = profiles.withColumn(
        "rank", row_number().over(Window.partitionBy("lang").orderBy("draw"))
    )
    return ranked.where(col("rank") <= max_rows)


def _profile_column() -> Column:
    def encode_profiles(chunk: Chunk) -> list:
        return [
            [profile.tobytes() for profile in ngram_profiles(chunk).astype(np.float16)]
        ]

    return scan_texts(encode_profiles, "profile binary")["profile"]


def _train_pairwise_classifiers(
    examples: DataFrame,
    pairs: Sequence[tuple[LanguageGroup, LanguageGroup]],
    max_rows: int,
) -> np.ndarray:
    """Fit one weight vector per class pair. The languages in a class share `max_rows`, which bounds the task size."""
    assignments = [
        (pair_id, sign, language, -(-max_rows // len(group)))
        for pair_id, pair in enumerate(pairs)
        for sign, group in zip((1, -1), pair)
        for language in group
    ]
    assignments_df = create_local_df(
        examples.sparkSession,
        assignments,
        "duel long, sign int, lang string, quota int",
    )
    pair_examples = examples.join(broadcast(assignments_df), "lang").where(
        "rank <= quota"
    )

    def train_pair(table: pa.Table) -> pa.Table:
        table = table.sort_by([("lang", "ascending"), ("rank", "ascending")])
        features = np.frombuffer(
            b"".join(table["profile"].to_pylist()), np.float16
        ).reshape(len(table), -1)
        weights = fit_linear_svm(
            features.astype(np.float32), table["sign"].to_numpy(), SVM_COST
        )
        return pa.table({"duel": table["duel"][:1], "weights": [weights.tobytes()]})

    classifiers = sorted(
        pair_examples.groupBy("duel")
        .applyInArrow(train_pair, "duel long, weights binary")
        .collect()
    )
    return np.frombuffer(
        b"".join(row.weights for row in classifiers), np.float32
    ).reshape(-1, 1 << FEATURE_BITS)
