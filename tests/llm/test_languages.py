import numpy as np
import pytest

from hypsomap.llm.languages import (
    identify_languages,
    filter_known_languages,
    fit_language_model,
    compute_trigram_profile,
)
from hypsomap.llm.queries import predicted_languages, read_corpus_table

ENGLISH = "the weather in the north is rather cold and the children stay in the house with their mother"
GERMAN = "das wetter im norden ist ziemlich kalt und die kinder bleiben mit ihrer mutter im haus"
GREEK = (
    "ο καιρός στον βορρά είναι αρκετά κρύος και τα παιδιά μένουν στο σπίτι με τη μητέρα τους, "
    "διαβάζοντας βιβλία δίπλα στο τζάκι μέχρι να φτάσει η άνοιξη"
)


@pytest.fixture(scope="module")
def model(spark):
    rows = [
        (ENGLISH, "en"),
        (GERMAN, "de"),
        (GERMAN, "twin"),
        (GERMAN, None),
        (None, "xx"),
        ("1 2 3", "yy"),
    ]
    return fit_language_model(spark.createDataFrame(rows, "text string, lang string"))


def test_trigram_profile_is_order_sensitive_and_preserves_similarity():
    def cosine_similarity(*texts):
        first, second = (compute_trigram_profile(text, 4096)[0] for text in texts)
        return first @ second / np.linalg.norm(first) / np.linalg.norm(second)

    assert abs(cosine_similarity("abcdef", "fedcba")) < 0.06
    assert cosine_similarity("abcdef", "abcdef uvwxyz") == pytest.approx(
        (6 / 13) ** 0.5, abs=0.06
    )
    assert cosine_similarity("Abc, 12 déf!", "abc DÉF") == pytest.approx(1)


def test_accuracy_on_held_out_sample_documents(spark, sample_tables):
    ground_truth = read_corpus_table(spark, sample_tables, "documents")
    held_out = (
        predicted_languages(spark, sample_tables)
        .join(ground_truth, "doc_id")
        .where("held_out")
        .toPandas()
    )
    assert (held_out.lang_pred == held_out.lang).mean() > 0.98
    assert held_out.score.between(0, 1).all()


def test_handles_edge_case_rows(documents, model):
    rows = [
        (None, "the cold"),
        (1, "die kinder " * 90000),
        (1, "mit ihrer"),
        (2, None),
        (3, ""),
        (4, "12 ½ ́!"),
    ]
    predictions = (
        identify_languages(documents(*rows, score="mine", other="mine"), model)
        .orderBy("doc_id")
        .collect()
    )
    assert model.languages == ("de", "en", "twin")
    assert [row.lang_pred for row in predictions] == [
        "en",
        "de",
        "de",
        "und",
        "und",
        "und",
    ]
    assert all(
        (row.score > 0) == (row.lang_pred != "und") and row.other == "mine"
        for row in predictions
    )


def test_filter_drops_only_texts_without_letters_or_in_clearly_unknown_languages(
    documents, model
):
    filtered_df = filter_known_languages(
        documents(ENGLISH, "Qi.", "𐐀", GREEK, "404", None), model
    )
    assert sorted(row.doc_id for row in filtered_df.collect()) == [0, 1, 2]


def test_empty_training_set_predicts_undetermined_and_keeps_texts_with_letters(
    documents,
):
    model = fit_language_model(documents(lang="en"))
    assert identify_languages(documents(ENGLISH), model).first()[2:] == ("und", 0.0)
    assert filter_known_languages(documents(GREEK, ""), model).count() == 1
    assert identify_languages(documents(), model).count() == 0
