"""Toxicity scoring with weak supervision.

A small labelled set is used to extend the hand-written lexicons. Lexicons and patterns then act as voters
(labelling functions) on every document, a label model estimates each voter's reliability from the vote counts,
and a logistic regression is trained on the label model's posteriors.
"""

import math
from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.ml.classification import LogisticRegression, LogisticRegressionModel
from pyspark.ml.feature import HashingTF
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from hypsomap.llm.label_model import LabelModel, fit_label_model
from hypsomap.llm.toxicity_voters import (
    ABUSIVE_WORDS,
    STEM_LENGTH,
    hit_density,
    build_voters,
    with_lexicon_hits,
    tokenize_words,
)
from hypsomap.runtime.storage import (
    checkpoint,
    checkpoint_and_aggregate,
    new_scratch_folder,
)

# A learned term needs at least this ratio of toxic to clean texts (higher if most texts are toxic), and must pass a
# likelihood-ratio test at about p = 0.0001.
_MIN_ODDS = 2
_MIN_G_STATISTIC = 15

_SKETCH_SIZE = 4
_N_FEATURES = 1 << 15

# Each task sends a full gradient per iteration, so the task count follows the sample size, not the cluster size.
_EXAMPLES_PER_TASK = 4000

# (minimum hit count, minimum hit density) pairs. Each threshold a text reaches becomes an extra feature, weighted
# as several words. A single hit is weak evidence, since it may be a harmless word in another language.
_HIT_THRESHOLDS = (
    (1, 0.05),
    (2, 0.002),
    (2, 0.005),
    (2, 0.01),
    (3, 0.002),
    (3, 0.005),
    (5, 0.005),
    (10, 0),
)
_THRESHOLD_FEATURE_WEIGHT = 10


@dataclass(frozen=True)
class ToxicityModel:
    """A fitted model. ``voter_names`` lists the voters of ``label_model``; ``classifier`` is None for empty input."""

    learned_terms: list[str]
    voter_names: list[str]
    label_model: LabelModel
    classifier: LogisticRegressionModel | None


def fit_toxicity_model(
    docs: DataFrame,
    labels: DataFrame,
    max_labelled: int = 30_000,
    max_terms: int = 1000,
    max_examples: int = 20_000,
    id_column: str = "doc_id",
    text_column: str = "text",
) -> ToxicityModel:
    """Fit a toxicity model on ``docs``, given ``labels`` with a ``toxic`` value of 0 or 1 for some of their ids.

    Up to ``max_terms`` terms are learned from at most ``max_labelled`` labelled documents, and the classifier is
    trained on at most ``max_examples`` documents. Both samples are hash-based. Votes are counted over all documents.

    Null labels and ids are ignored, and an id with conflicting labels is treated as toxic. If there are no labels,
    the classifier is trained from the hand-written voters alone. Extra columns are ignored.
    """
    spark = docs.sparkSession
    texts = docs.select(F.col(id_column).alias("id"), F.col(text_column).alias("text"))
    valid_labels = (
        labels.select(F.col(id_column).alias("id"), F.col("toxic").cast("int"))
        .filter("id IS NOT NULL AND toxic IN (0, 1)")
        .groupBy("id")
        .agg(F.max("toxic").alias("toxic"))
    )
    label_sample = F.broadcast(
        checkpoint(valid_labels.orderBy(F.xxhash64("id")).limit(max_labelled))
    )
    terms = _learn_terms(
        _deduplicate_by_sketch(texts.join(label_sample, "id")), max_terms
    )

    voters = build_voters(terms)
    vote_mask = sum(
        F.when(voter.fires, 1 << bit).otherwise(0) for bit, voter in enumerate(voters)
    )
    votes = checkpoint(
        with_lexicon_hits(texts, terms).select(
            "id", F.xxhash64("text").alias("text_hash"), vote_mask.alias("pattern")
        )
    )
    pattern_counts = (
        votes.join(valid_labels, "id", "left")
        .groupBy("pattern")
        .agg(
            *(
                F.count_if(F.col("toxic").eqNullSafe(label)).alias(f"n_{label}")
                for label in (None, 0, 1)
            )
        )
        .toArrow()
        .sort_by("pattern")
    )
    patterns, n_unlabelled, *n_labelled = (
        column.to_numpy() for column in pattern_counts.columns
    )
    fired = patterns[:, None] >> np.arange(len(voters)) & 1 == 1
    label_model = fit_label_model(
        fired,
        n_unlabelled,
        np.stack(n_labelled),
        np.array([voter.vote for voter in voters]),
    )

    classifier = None
    if len(patterns):
        posteriors = spark.createDataFrame(
            pa.table({"pattern": patterns, "posterior": label_model.posterior(fired)})
        )
        train_sample = (
            votes.select("text_hash", "pattern")
            .distinct()
            .orderBy("text_hash")
            .limit(max_examples)
        )
        targets = F.broadcast(checkpoint(train_sample.join(posteriors, "pattern")))
        examples = texts.join(targets, F.xxhash64("text") == F.col("text_hash"))
        classifier = _train_classifier(
            examples, terms, math.ceil(max_examples / _EXAMPLES_PER_TASK)
        )
    return ToxicityModel(
        terms, [voter.name for voter in voters], label_model, classifier
    )


def score_toxicity(
    docs: DataFrame,
    model: ToxicityModel,
    id_column: str = "doc_id",
    text_column: str = "text",
) -> DataFrame:
    """Return each input row's id and a toxicity ``score`` from 0 to 1 that depends only on its full text.

    Null and empty texts are scored as having no words. Ids may be null or duplicated, extra columns are
    ignored, and no shuffle is needed. A model fitted on empty input scores every row as 0.
    """
    texts = docs.select(F.col(id_column).alias("id"), F.col(text_column).alias("text"))
    if model.classifier is None:
        return texts.select(F.col("id").alias(id_column), F.lit(0.0).alias("score"))
    scored = model.classifier.transform(_with_features(texts, model.learned_terms))
    score = F.round(vector_to_array(F.col("probability"))[1], 6)
    return scored.select(F.col("id").alias(id_column), score.alias("score"))


def _deduplicate_by_sketch(labelled: DataFrame) -> DataFrame:
    """Drop near-duplicate texts and return the ``toxic`` label and distinct ``words`` of the rest.

    A text's sketch is the smallest hashes of its word trigrams, and the text is kept only if it has the lowest id
    for each of them. Without this step, every word of a frequently copied toxic text would look abusive, whether
    or not the copies were edited. The broadcast is bounded by the sample size.
    """
    trigram_hashes = F.transform(
        "words", lambda _, i: F.xxhash64(F.slice("words", i + 1, 3))
    )
    sketched = checkpoint(
        labelled.select(
            "id", "toxic", tokenize_words(F.col("text")).alias("words")
        ).select(
            "id",
            "toxic",
            F.array_join(F.array_distinct("words"), " ").alias("vocabulary"),
            F.slice(
                F.sort_array(F.array_distinct(trigram_hashes)), 1, _SKETCH_SIZE
            ).alias("sketches"),
        )
    )
    sketch_hashes = sketched.select("id", F.explode("sketches").alias("sketch"))
    min_id_counts = (
        sketch_hashes.groupBy("sketch")
        .agg(F.min("id").alias("id"))
        .groupBy("id")
        .count()
    )
    deduplicated = sketched.join(F.broadcast(min_id_counts), "id").filter(
        F.col("count") == F.size("sketches")
    )
    return deduplicated.select("toxic", F.split("vocabulary", " ").alias("words"))


def _learn_terms(examples: DataFrame, max_terms: int) -> list[str]:
    """Return the words and stems that best predict toxicity among examples with no hand-written lexicon hits."""
    examples = examples.filter(~F.arrays_overlap("words", F.lit(ABUSIVE_WORDS)))
    long_words = f"filter(words, word -> length(word) >= {STEM_LENGTH})"
    stems = f"transform({long_words}, word -> left(word, {STEM_LENGTH}) || '*')"
    # Add an empty sentinel term to every example, so that its counts give the class totals.
    counts, totals = checkpoint_and_aggregate(
        examples.selectExpr(
            "toxic",
            f"explode(concat(words, array_distinct({stems}), array(''))) AS term",
        )
        .groupBy("term")
        .agg(
            F.expr("count_if(toxic = 1) AS n_toxic"),
            F.expr("count_if(toxic = 0) AS n_clean"),
        )
        .filter("n_toxic > 1"),
        toxic=F.max("n_toxic"),
        clean=F.max("n_clean"),
    )
    if not totals["toxic"] or not totals["clean"]:
        return []
    base_rate = totals["toxic"] / (totals["toxic"] + totals["clean"])
    n_toxic = F.col("n_toxic")
    n_clean = F.col("n_clean")
    min_odds = _MIN_ODDS * max(1, base_rate / (1 - base_rate))
    g_statistic = 2 * (
        n_toxic * F.log(n_toxic / (n_toxic + n_clean) / base_rate)
        + F.coalesce(
            n_clean * F.log(n_clean / (n_toxic + n_clean) / (1 - base_rate)), F.lit(0.0)
        )
    )
    significant_terms = counts.filter(
        (n_toxic >= min_odds * n_clean) & (g_statistic >= _MIN_G_STATISTIC)
    )
    return [
        row.term
        for row in significant_terms.orderBy(g_statistic.desc(), "term")
        .limit(max_terms)
        .collect()
    ]


def _with_features(texts: DataFrame, learned_terms: Sequence[str]) -> DataFrame:
    flags = {
        f"{n} hits at {rate}": (F.size("hits") >= n) & (hit_density() >= rate)
        for n, rate in _HIT_THRESHOLDS
    }
    flag_terms = (
        F.array_repeat(F.lit(name), flag.cast("int") * _THRESHOLD_FEATURE_WEIGHT)
        for name, flag in flags.items()
    )
    terms = with_lexicon_hits(texts, learned_terms).withColumn(
        "terms", F.concat(F.array_distinct("words"), *flag_terms)
    )
    return HashingTF(
        inputCol="terms", outputCol="features", numFeatures=_N_FEATURES
    ).transform(terms)


def _train_classifier(
    examples: DataFrame, learned_terms: Sequence[str], n_tasks: int
) -> LogisticRegressionModel:
    """Train on soft labels: each distinct text is both a toxic and a clean example, weighted by its ``posterior``."""
    distinct_examples = (
        examples.select("text", "posterior").distinct().repartition(n_tasks)
    )
    weighted = _with_features(distinct_examples, learned_terms).selectExpr(
        "features",
        "stack(2, 1D, posterior + 1e-6, 0D, 1 - posterior + 1e-6) AS (label, weight)",
    )
    regression = LogisticRegression(
        weightCol="weight", regParam=0.01, standardization=False, maxIter=25, tol=1e-4
    )
    # Save and reload to drop the training summary, which references the session and cannot be serialized to tasks.
    regression.fit(weighted).save(path := new_scratch_folder(examples.sparkSession))
    return LogisticRegressionModel.load(path)
