"""Language identification with hyperdimensional profiles (Joshi, Halseth and Kanerva, 2016).

Each letter is assigned a random bipolar vector. The vectors of three consecutive letters are rotated by position
and multiplied elementwise (*binding*) to form a trigram vector. A text's profile is the sum (*bundling*) of its
trigram vectors, and a language's prototype is the sum of the profiles of its training examples.
"""

import functools
import sys
import unicodedata
from collections import defaultdict
from collections.abc import Iterable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from hypsomap.runtime.tasks import map_batches, ship_package, repartition_for_compute

UNDETERMINED = "und"

_NGRAM_SIZE = 3
_SPACE = ord(" ")

# Letters outside the Basic Multilingual Plane map into the surrogate and private-use ranges, which have no letters.
_SPARE_CODES = range(0xD800, 0xF900)

# Profiles are scaled to this norm and rounded to integers, so their sum does not depend on aggregation order.
_MAX_EXAMPLE_LENGTH = 1 << 20


@dataclass(frozen=True)
class LanguageModel:
    """One unit-norm prototype vector per language, in the order of ``languages``."""

    languages: tuple[str, ...]
    prototypes: np.ndarray

    def identify(self, text: str | None) -> tuple[str, float, int]:
        """Return the nearest language, its cosine similarity, and the number of distinct trigrams in the text."""
        vector, n_trigrams = compute_trigram_profile(text, self.prototypes.shape[1])
        if not self.languages or not vector.any():
            return UNDETERMINED, 0.0, n_trigrams
        # Avoid a matrix product: its rounding varies between rows, which would break ties arbitrarily.
        similarities = (self.prototypes * vector).sum(axis=1) / np.linalg.norm(vector)
        return (
            self.languages[similarities.argmax()],
            min(max(float(similarities.max()), 0.0), 1.0),
            n_trigrams,
        )


def fit_language_model(
    examples: DataFrame,
    dimensions: int = 1024,
    examples_per_language: int = 5000,
    text_column: str = "text",
    language_column: str = "lang",
) -> LanguageModel:
    """Fit a prototype vector for each language in ``examples``. ``dimensions`` must be a multiple of 64.

    Each language is trained on a deduplicated, hash-based sample of about ``examples_per_language`` texts. Rows
    with a null language or no letters are ignored. Profiles are summed on the executors, and only one vector per
    language is collected to the driver.
    """
    if dimensions % 64 or dimensions < 64 * _NGRAM_SIZE:
        raise ValueError(
            f"dimensions must be a multiple of 64 and at least {64 * _NGRAM_SIZE}"
        )

    def sum_profiles(batches: Iterable[pa.RecordBatch]) -> Iterator[list]:
        sums = defaultdict(lambda: np.zeros(dimensions, np.int64))
        for batch in batches:
            for language, text in zip(batch["language"].to_pylist(), batch["text"]):
                vector, _ = compute_trigram_profile(text.as_py(), dimensions)
                if vector.any():
                    sums[language] += np.rint(
                        vector * (_MAX_EXAMPLE_LENGTH / np.linalg.norm(vector))
                    ).astype(np.int64)
        for language, total in sums.items():
            yield [[language] * dimensions, np.arange(dimensions), total]

    labelled = examples.select(
        F.col(language_column).cast("string").alias("language"),
        F.col(text_column).alias("text"),
    ).dropna()
    counts = labelled.groupBy("language").agg(F.approx_count_distinct("text")).collect()
    if not counts:
        return LanguageModel((), np.empty((0, dimensions)))
    n_texts = F.create_map(*(F.lit(value) for row in counts for value in row))[
        F.col("language")
    ]
    sample = labelled.filter(
        F.pmod(F.xxhash64("text"), n_texts) < examples_per_language
    ).distinct()
    totals = (
        map_batches(
            repartition_for_compute(sample, "text"),
            sum_profiles,
            "language string, dimension long, total long",
        )
        .groupBy("language", "dimension")
        .agg(F.sum("total").alias("total"))
        .toArrow()
        .sort_by([("language", "ascending"), ("dimension", "ascending")])
    )
    sums = totals["total"].to_numpy().reshape(-1, dimensions)
    languages = tuple(totals["language"].unique().to_pylist())
    return LanguageModel(languages, sums / np.linalg.norm(sums, axis=1, keepdims=True))


def identify_languages(
    docs: DataFrame, model: LanguageModel, text_column: str = "text"
) -> DataFrame:
    """Add the predicted language of each row's full text as ``lang_pred`` and its cosine similarity as ``score``.

    Null texts and texts without letters get ``und`` with score 0, as do all texts if the model has no languages.
    Ties go to the language that sorts first. Existing ``lang_pred`` and ``score`` columns are overwritten, and all
    other columns are preserved.
    """
    prediction = _predict_language(docs.sparkSession, model, text_column)
    return docs.withColumns(
        {"lang_pred": prediction["language"], "score": prediction["score"]}
    )


def filter_known_languages(
    docs: DataFrame,
    model: LanguageModel,
    min_score: float = 0.1,
    min_trigrams: int = 100,
    text_column: str = "text",
) -> DataFrame:
    """Drop rows whose text has no letters or matches no language in the model, leaving other rows unchanged.

    Short texts have low cosine similarity to every language, so ``min_score`` applies only to texts with at least
    ``min_trigrams`` distinct trigrams. It is not applied if the model has no languages.
    """
    prediction = _predict_language(docs.sparkSession, model, text_column)
    is_unknown = (prediction["n_trigrams"] >= min_trigrams) & (
        prediction["score"] < (min_score if model.languages else 0.0)
    )
    return docs.filter((prediction["n_trigrams"] > 0) & ~is_unknown)


def compute_trigram_profile(
    text: str | None, dimensions: int
) -> tuple[np.ndarray, int]:
    """Return the sum of a text's trigram vectors and the number of distinct trigrams.

    Each run of non-letters is collapsed to one space. Term frequency is sublinear: a trigram's weight increases by
    one each time its count quadruples, so a repeated word does not dominate the profile.
    """
    if not text or not any(map(str.isalpha, text)):
        return np.zeros(dimensions), 0
    codes = _letter_codes()[np.frombuffer(f" {text} ".encode("utf-32-le"), "<u4")]
    is_letter = codes != _SPACE
    codes = codes[np.concatenate([[True], is_letter[1:] | is_letter[:-1]])].astype(
        np.int64
    )
    trigrams, counts = np.unique(
        codes[:-2] << 32 | codes[1:-1] << 16 | codes[2:], return_counts=True
    )

    first, second, third = _rotated_letter_vectors(dimensions)
    vectors = (
        first[trigrams >> 32]
        ^ second[trigrams >> 16 & 0xFFFF]
        ^ third[trigrams & 0xFFFF]
    )
    vectors = np.repeat(vectors, (np.frexp(counts)[1] + 1) // 2, axis=0).view(np.uint8)
    n_negative = np.zeros(dimensions, np.int64)
    for start in range(0, len(vectors), 255):
        n_negative += (
            np.unpackbits(vectors[start : start + 255])
            .reshape(-1, dimensions)
            .sum(axis=0, dtype=np.uint8)
        )
    return len(vectors) - 2.0 * n_negative, len(trigrams)


def _predict_language(
    spark: SparkSession, model: LanguageModel, text_column: str
) -> Column:
    ship_package(spark)
    result_type = pa.struct(
        {"language": pa.string(), "score": pa.float64(), "n_trigrams": pa.int64()}
    )

    @F.arrow_udf("language string, score double, n_trigrams long")
    def identify(texts: pa.Array) -> pa.Array:
        return pa.array([model.identify(text.as_py()) for text in texts], result_type)

    return identify(text_column)


@functools.cache
def _letter_codes() -> np.ndarray:
    """Map each code point to a 16-bit code: its lowercase form for letters and marks, otherwise a space."""
    codes = np.full(sys.maxunicode + 1, _SPACE, np.uint16)
    for code_point, category in enumerate(
        map(unicodedata.category, map(chr, range(len(codes))))
    ):
        if category[0] in "LM":
            lower = ord(chr(code_point).lower()[0])
            codes[code_point] = (
                lower if lower <= 0xFFFF else _SPARE_CODES[lower % len(_SPARE_CODES)]
            )
    return codes


@functools.lru_cache(maxsize=1)
def _rotated_letter_vectors(dimensions: int) -> list[np.ndarray]:
    """Return, for each trigram position, the bit-packed letter vectors rotated by that many 64-bit words.

    A set bit represents -1, so XOR is elementwise multiplication. The fixed seed gives every worker the same vectors.
    """
    n_words = dimensions // 64
    vectors = np.random.PCG64(0).random_raw((1 << 16, n_words))
    wrapped = np.hstack([vectors, vectors[:, : _NGRAM_SIZE - 1]])
    return [
        wrapped[:, position : position + n_words] for position in range(_NGRAM_SIZE)
    ]
