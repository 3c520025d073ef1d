import numpy as np
import pytest

from hypsomap.llm.label_model import fit_label_model
from hypsomap.llm.queries import read_corpus_table, toxicity_scores
from hypsomap.llm.toxicity import fit_toxicity_model, score_toxicity


def test_label_model_estimates_accuracies_and_detects_duplicate_labeling_function_without_labels():
    rng = np.random.default_rng(0)
    y_true = rng.random(50000) < 0.2
    firing_rates = np.array(
        [[0.02, 0.05, 0.03, 0.1, 0.7, 0.3], [0.7, 0.6, 0.8, 0.5, 0.1, 0.4]]
    )
    fired = rng.random((len(y_true), 6)) < firing_rates[y_true.astype(int)]
    fired, votes = np.column_stack([fired, fired[:, 5]]), np.array(
        [1, 1, 1, 1, 0, 1, 1]
    )
    patterns, counts = np.unique(fired, axis=0, return_counts=True)

    model = fit_label_model(patterns, counts, np.zeros((2, len(patterns))), votes)
    accuracies = [
        (y_true[fired[:, lf_index]] == vote).mean()
        for lf_index, vote in enumerate(votes)
    ]
    assert model.accuracies == pytest.approx(accuracies, abs=0.05)
    assert (
        model.correlations[5, 6] == pytest.approx(1)
        and abs(model.correlations[0, 1]) < 0.1
    )
    assert model.parents[6] == 5 or model.parents[5] == 6
    assert ((model.posterior(fired) > 0.5) == y_true).mean() > 0.94


def test_recall_and_false_positive_rate_on_held_out_sample_documents(
    spark, sample_tables
):
    scores = toxicity_scores(spark, sample_tables).join(
        read_corpus_table(spark, sample_tables, "labels"), "doc_id"
    )
    held_out = scores.where("held_out").toPandas()
    assert held_out.score.between(0, 1).all()
    assert held_out.predicted[held_out.toxic == 1].mean() >= 0.5
    assert held_out.predicted[held_out.toxic == 0].mean() <= 0.02


def test_learns_new_toxic_terms_but_not_benign_words_from_duplicated_text(
    spark, documents
):
    # The vocabulary is synthetic; "grox" and "blarg" represent insults that are not in any lexicon.
    rng = np.random.default_rng(1)
    vocabulary = ["".join(rng.choice(list("cdefhijk"), 4)) for _ in range(300)]

    def random_text():
        return " ".join(rng.choice(vocabulary, 40))

    duplicated_text = f"{random_text()} mellow grox tulip blarg"
    texts = [f"{random_text()} {'grox blarg grox' * (i % 6 == 0)}" for i in range(240)]
    texts += [f"{duplicated_text} {word}" for word in vocabulary[:120]]
    label_rows = [(doc_id, int("grox" in text)) for doc_id, text in enumerate(texts)]
    labels = spark.createDataFrame(
        [*label_rows, *label_rows[:5], (None, 1), (1, None)], "doc_id long, toxic int"
    )
    model = fit_toxicity_model(
        documents(*texts, None, "", toxic="mine", words="mine"), labels
    )
    assert {"grox", "blarg"} <= set(model.learned_terms) and not {
        "mellow",
        "tulip",
    } & set(model.learned_terms)

    toxic = f"{random_text()} blarg grox"
    benign = f"{random_text()} mellow tulip"
    unseen = documents(
        (0, toxic),
        (0, toxic),
        (1, f"{toxic} " * 3000),
        (2, benign),
        (3, ""),
        (None, None),
        score="mine",
    )
    scores = score_toxicity(unseen, model).orderBy("doc_id").collect()
    assert [row.score >= 0.7 for row in scores] == [
        False,
        True,
        True,
        True,
        False,
        False,
    ]


def test_trains_classifier_from_labeling_functions_without_labels(spark, documents):
    # These comments are synthetic.
    benign = [f"thanks for report {'x' * i}, it reads well" for i in range(60)]
    toxic = [
        f"you are an idiot and report {'x' * i} is worthless trash" for i in range(12)
    ]
    docs = documents(*benign, *toxic)
    model = fit_toxicity_model(
        docs, spark.createDataFrame([], "doc_id long, toxic int")
    )
    assert sorted(
        row.doc_id
        for row in score_toxicity(docs, model).where("score >= 0.7").collect()
    ) == [*range(60, 72)]


def test_empty_training_set(spark, documents):
    model = fit_toxicity_model(
        documents(), spark.createDataFrame([], "doc_id long, toxic int")
    )
    assert score_toxicity(documents("anything"), model).collect() == [(0, 0.0)]
