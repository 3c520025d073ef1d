import random

import pyarrow as pa
import pyarrow.parquet as pq
import pytest

import corpus_pipeline

BANNER = "all of our stories are free to read for as long as you like"
WORDS = "the a river stone walks under over green slowly house bird sings when night comes and light falls".split()
DOCUMENTS = pa.schema(
    {
        "doc_id": pa.int64(),
        "text": pa.string(),
        "lang": pa.string(),
        "score": pa.string(),
        "n_chars": pa.int64(),
    }
)


def _random_text(seed, n_words=80):
    return " ".join(random.Random(seed).choices(WORDS, k=n_words))


def _write(table_dir, rows, items):
    records = [
        dict(zip(DOCUMENTS.names, (doc_id, text, "en", "mine", len(text or ""))))
        for doc_id, text in rows
    ]
    pq.write_table(
        pa.Table.from_pylist(records, DOCUMENTS), table_dir / "documents.parquet"
    )
    benchmark = {
        "item_id": pa.array(range(len(items)), pa.int64()),
        "text": pa.array(items, pa.string()),
    }
    pq.write_table(pa.table(benchmark), table_dir / "benchmark.parquet")
    return str(table_dir)


def test_applies_every_stage_and_resumes_after_failure(spark, tmp_path, monkeypatch):
    rows = [(doc_id, f"{_random_text(doc_id)}\n{BANNER}") for doc_id in range(6)]
    rows += [
        (10, None),
        (11, "12345"),
        (12, _random_text(0)),
        (13, f"{_random_text(13)} {_random_text(99, 30)}"),
        rows[1],
    ]
    input_dir = _write(tmp_path, rows, [_random_text(99, 30)])
    output_dir = str(tmp_path / "out")

    def failing_stage(session, docs, sf_dir):
        return docs.selectExpr("string(raise_error('lost')) AS text")

    with monkeypatch.context() as patch, pytest.raises(Exception, match="lost"):
        patch.setattr(
            corpus_pipeline,
            "STAGES",
            [*corpus_pipeline.STAGES[:2], ("near_dedup", failing_stage)],
        )
        corpus_pipeline.run(spark, input_dir, output_dir)
    encoded = corpus_pipeline.run(spark, input_dir, output_dir).collect()
    assert sorted(row.doc_id for row in encoded) == [*range(6)]
    assert all(row.n_tokens == len(row.ids) >= 80 for row in encoded)

    attempts = [
        sorted(stage_dir.iterdir())
        for stage_dir in sorted((tmp_path / "out").iterdir())
    ]
    assert list(map(len, attempts)) == [1, 1, 2, 1, 1]
    outputs = [
        pq.read_table(stage_attempts[-1]).sort_by("doc_id")
        for stage_attempts in attempts[:4]
    ]
    assert [table["doc_id"].to_pylist()[-3:] for table in outputs] == [
        [5, 12, 13],
        [5, 12, 13],
        [4, 5, 13],
        [3, 4, 5],
    ]
    assert all(
        table.schema.names == DOCUMENTS.names
        and set(table["score"].to_pylist()) == {"mine"}
        for table in outputs
    )
    final_rows = outputs[-1].to_pylist()
    assert [BANNER in row["text"] for row in final_rows] == [False] * 5 + [True]
    assert all(row["n_chars"] == len(row["text"]) for row in final_rows)


def test_empty_tables(spark, tmp_path):
    assert corpus_pipeline.run(spark, _write(tmp_path, [], [])).count() == 0
