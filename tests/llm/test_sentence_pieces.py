import hashlib
from pathlib import Path

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from sentencepiece import SentencePieceProcessor

from hypsomap.llm.batches import Ragged
from hypsomap.llm.piece_model import SentencePieceModel
from hypsomap.llm.queries import (
    SENTENCEPIECE_MODEL_FILE,
    piece_digests,
    resolve_tokenizer_path,
)
from hypsomap.llm.sentence_pieces import decode_pieces, encode_pieces
from tests.support.tables import read_rows

TEXTS = st.text() | st.text(" ▁\nathe.é語😀\0<s>", max_size=60)
TOKEN_IDS = st.lists(
    st.integers(0, 31999)
    | st.integers(0, 270)
    | st.sampled_from([1, 229, 153, 132, 28705]),
    max_size=9,
)


@pytest.fixture(scope="module")
def library():
    return SentencePieceProcessor(
        model_file=resolve_tokenizer_path(SENTENCEPIECE_MODEL_FILE)
    )


@pytest.fixture(scope="module")
def model():
    return SentencePieceModel(
        Path(resolve_tokenizer_path(SENTENCEPIECE_MODEL_FILE)).read_bytes()
    )


@settings(deadline=None, database=None, max_examples=200)
@given(st.lists(TEXTS, min_size=1, max_size=6))
def test_encode_matches_sentencepiece(model, library, texts):
    assert model.encode(pa.array(texts)).to_lists().to_pylist() == list(
        map(library.encode, texts)
    )


@settings(deadline=None, database=None, max_examples=200)
@given(st.lists(TOKEN_IDS, min_size=1, max_size=4))
def test_decode_matches_sentencepiece(model, library, sequences):
    ids = Ragged.of_lengths(
        np.array(sum(sequences, []), np.int32), list(map(len, sequences))
    )
    assert model.decode(ids).to_pylist() == [
        library.decode(ids) if ids else "" for ids in sequences
    ]


def test_encodes_long_words_and_runs_of_spaces(model, library):
    texts = [
        unit * count
        for unit in (" ", "a", "ab", "=-", "nation", " " * 15 + "x")
        for count in (15, 255, 3001)
    ]
    assert model.encode(pa.array(texts)).to_lists().to_pylist() == library.encode(texts)


def test_full_word_cache_does_not_change_results(library, monkeypatch):
    monkeypatch.setattr("hypsomap.llm.piece_model._REMEMBERED_WORDS", 4)
    model = SentencePieceModel(
        Path(resolve_tokenizer_path(SENTENCEPIECE_MODEL_FILE)).read_bytes()
    )
    for text in ("one two three", "three four five", "six one five two"):
        assert model.encode(pa.array([text])).values.tolist() == library.encode(text)


def test_rejects_non_bpe_model():
    with pytest.raises(ValueError, match="not a BPE model"):
        SentencePieceModel(b"")


def test_edge_case_rows_round_trip(spark, documents):
    rows = [
        (None, "no id"),
        (1, "twice"),
        (1, "twice"),
        (2, None),
        (3, ""),
        (4, " é\n" * 50000),
    ]
    path = resolve_tokenizer_path(SENTENCEPIECE_MODEL_FILE)
    encoded = encode_pieces(documents(*rows, ids="mine", id="mine"), path)
    assert decode_pieces(encoded, path).orderBy("doc_id").collect() == [
        (doc_id, text or "") for doc_id, text in rows
    ]
    assert encode_pieces(documents(), path).count() == 0
    invalid_df = spark.createDataFrame(
        [(0, None), (1, [None, 99999])], "doc_id long, ids array<int>"
    )
    assert sorted(decode_pieces(invalid_df, path).collect()) == [(0, ""), (1, " ⁇  ⁇ ")]


def test_sample_digests_match_sentencepiece(spark, library, sample_tables):
    def compute_digests(ids):
        texts = ",".join(map(str, ids)), library.decode(ids)
        return len(ids), *(hashlib.sha256(text.encode()).hexdigest() for text in texts)

    expected = [
        (row["doc_id"], *compute_digests(library.encode(row["text"])))
        for row in read_rows(sample_tables, "documents")
    ]
    assert sorted(piece_digests(spark, sample_tables).collect()) == sorted(expected)
