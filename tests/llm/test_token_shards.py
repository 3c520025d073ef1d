import itertools
import zlib
from pathlib import Path

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from hypsomap.llm.queries import (
    BYTE_LEVEL_TOKENIZER_FILE,
    token_shard_digests,
    resolve_tokenizer_path,
)
from hypsomap.llm.text_encoder import TextEncoder
from hypsomap.llm.token_shards import write_token_shards
from hypsomap.llm.wavelet import WaveletMatrix
from tests.support.tables import read_rows

FRAGMENTS = [*" \n\t\x85\xa0 \x1c.,'\"a1é×я語", "  ", "'s", "the", "<|endoftext|>"]
TEXTS = st.text() | st.lists(st.sampled_from(FRAGMENTS)).map("".join)


@pytest.fixture(scope="module", params=[BYTE_LEVEL_TOKENIZER_FILE, "word_bpe_49k.json"])
def encoders(request):
    tokenizer_json = Path(resolve_tokenizer_path(request.param)).read_text("utf-8")
    return TextEncoder(tokenizer_json), Tokenizer.from_str(tokenizer_json)


@pytest.fixture(scope="module")
def ids_of():
    tokenizer = Tokenizer.from_file(resolve_tokenizer_path(BYTE_LEVEL_TOKENIZER_FILE))
    return lambda text: [*tokenizer.encode(text or "", add_special_tokens=False).ids, 2]


@settings(deadline=None, database=None, max_examples=200)
@given(st.lists(TEXTS, min_size=1, max_size=5))
def test_per_word_encoding_matches_full_text_encoding(encoders, texts):
    encoder, tokenizer = encoders
    expected = [tokenizer.encode(text, add_special_tokens=False).ids for text in texts]
    assert encoder.encode(pa.array(texts)).to_lists().to_pylist() == expected


@pytest.mark.parametrize(
    ("length", "largest"), [(1, 0), (64, 1), (65536, 300), (140001, 70000)]
)
def test_wavelet_matrix_queries_match_source_array(length, largest):
    values = np.random.default_rng(length).zipf(1.3, length) % (largest + 1)
    matrix = WaveletMatrix.of(values)
    assert np.array_equal(matrix.values(), values) and np.array_equal(
        matrix.access(np.arange(length)), values
    )
    for value in (0, 1, int(values[-1]), largest, 1 << 20, -1):
        assert np.array_equal(matrix.find(value), np.flatnonzero(values == value))
        assert matrix.count(value, length // 3, length - 1) == np.count_nonzero(
            values[length // 3 : -1] == value
        )


@pytest.mark.usefixtures("as_if_large")
def test_edge_case_rows_round_trip_in_order_and_are_searchable(
    documents, ids_of, tmp_path
):
    rows = [
        (None, "no id"),
        (-4, None),
        (1, "a cat"),
        (1, "a cat"),
        (1, "b"),
        (2, ""),
        (3, "a cat and a dog " * 3000),
    ]
    rows += [(doc_id, f"cat {doc_id} is a cat") for doc_id in range(4, 40)]
    path = resolve_tokenizer_path(BYTE_LEVEL_TOKENIZER_FILE)
    shards = write_token_shards(
        documents(*reversed(rows), id="mine"), str(tmp_path), path, 2, shard_tokens=40
    )
    encoded = [ids_of(text) for _, text in rows]
    stream = sum(encoded, [])
    starts = list(itertools.accumulate(map(len, encoded), initial=0))

    result = shards.documents().orderBy("start").collect()
    assert [(row.doc_id, row.start) for row in result] == [
        (doc_id, start) for (doc_id, _), start in zip(rows, starts)
    ]
    assert [np.frombuffer(row.ids, "<u4").tolist() for row in result] == encoded
    assert shards.manifest().count() == len(list(tmp_path.glob("shards/*.wavelet"))) > 4

    positions = [0, 7, 9000, len(stream) - 1]
    assert sorted(shards.tokens_at([*positions, len(stream)]).collect()) == [
        (pos, stream[pos]) for pos in positions
    ]
    phrase = ids_of(" a cat")[:-1]
    assert dict(shards.count_tokens([*phrase, 9]).collect()) == {
        token: stream.count(token) for token in [*phrase, 9]
    }
    assert shards.occurrences(phrase).orderBy("position").collect() == [
        (doc_id, offset, start + offset)
        for (doc_id, _), ids, start in zip(rows, encoded, starts)
        for offset in range(len(ids))
        if ids[offset : offset + 2] == phrase
    ]
    assert shards.occurrences([2, ids_of("cat")[0]]).count() == 0
    with pytest.raises(FileExistsError):
        write_token_shards(documents("more"), str(tmp_path), path, 2)


def test_empty_input(documents, tmp_path):
    shards = write_token_shards(
        documents(), str(tmp_path), resolve_tokenizer_path(BYTE_LEVEL_TOKENIZER_FILE), 2
    )
    assert shards.documents().count() == 0


def test_sample_digests_match_reference_tokenizer(spark, ids_of, sample_tables):
    expected, start = [], 0
    for row in sorted(
        read_rows(sample_tables, "documents"), key=lambda row: row["doc_id"]
    ):
        ids = np.array(ids_of(row["text"]), "<u4")
        expected.append((row["doc_id"], start, len(ids), zlib.crc32(ids)))
        start += len(ids)
    assert sorted(token_shard_digests(spark, sample_tables).collect()) == expected
