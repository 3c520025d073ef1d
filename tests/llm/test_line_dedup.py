import pyarrow.parquet as pq
import pytest

from hypsomap.llm.line_dedup import drop_repeated_lines, strip_repeated_lines
from hypsomap.llm.queries import DEDUPLICATED_LINES_SQL, deduplicated_lines

BANNER = "Subscribe to our newsletter for more news"


def test_sample_matches_reference_sql(spark, run_sql, sample_tables):
    result = sorted(deduplicated_lines(spark, sample_tables).collect())
    assert result == run_sql(DEDUPLICATED_LINES_SQL, sample_tables, "documents")
    assert any(row.n_dropped for row in result)


@pytest.mark.usefixtures("as_if_large")
def test_edge_case_texts_match_reference_sql_without_broadcast(
    spark, documents, run_sql, tmp_path
):
    texts = [
        None,
        "",
        "\n\n",
        BANNER,
        f"\t{BANNER.upper()}\x0b\r\nown",
        f"{BANNER}\nown\n" * 20000,
        f"\xa0{BANNER}",
    ]
    texts += [f"{BANNER}\n{'é' * 39}\n{'é' * 40}\n{BANNER}"] * 4 + ["É" * 40, "é" * 39]
    pq.write_table(documents(*texts).toArrow(), tmp_path / "documents.parquet")
    result = sorted(deduplicated_lines(spark, str(tmp_path)).collect())
    assert result == run_sql(DEDUPLICATED_LINES_SQL, str(tmp_path), "documents")
    assert [row.n_dropped for row in result] == [
        0,
        0,
        0,
        1,
        1,
        20000,
        0,
        2,
        2,
        2,
        0,
        0,
        0,
    ]


def test_document_frequency_counts_distinct_non_null_ids(documents):
    rows = [(1, "a\nb"), (1, "a\nb"), (1, "b\na"), (2, "b"), (None, "a\nb"), (3, None)]
    docs = documents(*rows, lines="mine", loss="mine", n_lines="mine")
    result = (
        drop_repeated_lines(docs, min_chars=1, min_documents=2)
        .orderBy("doc_id")
        .collect()
    )
    assert [(row.doc_id, row.text, row.n_lines, row.n_dropped) for row in result] == [
        (None, "a", 2, 1),
        *[(1, "a", 2, 1)] * 3,
        (2, "b", 1, 0),
        (3, None, 1, 0),
    ]
    assert {(row.lines, row.loss) for row in result} == {("mine", "mine")}
    assert strip_repeated_lines(docs).columns == docs.columns


def test_empty_input(documents):
    assert drop_repeated_lines(documents()).count() == 0
