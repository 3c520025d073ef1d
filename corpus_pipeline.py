"""Pipeline that turns raw documents into the token ids of a clean training corpus.

Run as ``python corpus_pipeline.py TABLES OUTPUT``, where TABLES contains ``documents.parquet`` and
``benchmark.parquet``. Each stage writes Parquet to a subdirectory of OUTPUT, and an interrupted run resumes
after the last completed stage.
"""

import argparse

from pyspark.sql import DataFrame, SparkSession

from hypsomap.llm.decontamination import drop_contaminated
from hypsomap.llm.languages import filter_known_languages
from hypsomap.llm.line_dedup import strip_repeated_lines
from hypsomap.llm.queries import (
    SENTENCEPIECE_MODEL_FILE,
    fit_corpus_language_model,
    piece_digest_columns,
    read_corpus_table,
    resolve_tokenizer_path,
)
from hypsomap.llm.sentence_pieces import encode_pieces
from hypsomap.llm.simhash import drop_near_duplicates
from hypsomap.runtime.session import create_session
from hypsomap.runtime.storage import Folder, new_scratch_folder


def language_id(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that are null, contain no letters, or match none of the languages labelled in ``docs``."""
    return filter_known_languages(docs, fit_corpus_language_model(docs))


def line_dedup(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Remove lines repeated across many documents and recompute ``n_chars``. Documents left empty are kept."""
    return strip_repeated_lines(
        docs, length_column="n_chars" if "n_chars" in docs.columns else None
    )


def near_dedup(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the row with the smallest id in each near-duplicate cluster. All empty texts form one cluster."""
    return drop_near_duplicates(docs, shingle_words=3, max_distance=2)


def decontamination(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that contain a ``benchmark`` item, either verbatim or with different numbers and names."""
    return drop_contaminated(docs, read_corpus_table(spark, sf_dir, "benchmark"))


def sentencepiece(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Tokenize documents, returning ``doc_id``, token ``ids``, token count and digests of the ids and decoded text."""
    encoded_df = encode_pieces(
        docs, resolve_tokenizer_path(SENTENCEPIECE_MODEL_FILE), with_decoded=True
    )
    return encoded_df.select("doc_id", *piece_digest_columns(), "ids")


STAGES = [
    ("language_id", language_id),
    ("line_dedup", line_dedup),
    ("near_dedup", near_dedup),
    ("decontamination", decontamination),
    ("sentencepiece", sentencepiece),
]


def run(spark: SparkSession, sf_dir: str, output: str | None = None) -> DataFrame:
    """Run the stages in order on ``documents``, checkpointing each under ``output`` or a scratch directory."""
    output = output or new_scratch_folder(spark)
    docs = read_corpus_table(spark, sf_dir, "documents")
    for stage_number, (name, stage) in enumerate(STAGES, start=1):
        path, is_complete = _resolve_attempt_path(
            spark, f"{output}/{stage_number}-{name}"
        )
        if not is_complete:
            stage(spark, docs, sf_dir).write.parquet(path)
        docs = spark.read.parquet(path)
    return docs


def _resolve_attempt_path(spark: SparkSession, folder: str) -> tuple[str, bool]:
    """Return (latest attempt path, True) if it completed, else (new path, False). Failed attempts are left in place."""
    n_attempts = len(Folder(spark, folder).names())
    is_complete = "_SUCCESS" in Folder(spark, f"{folder}/attempt-{n_attempts}").names()
    return (
        f"{folder}/attempt-{n_attempts if is_complete else n_attempts + 1}",
        is_complete,
    )


if __name__ == "__main__":
    parser = argparse.ArgumentParser(description=__doc__)
    parser.add_argument("tables")
    parser.add_argument("output")
    arguments = parser.parse_args()
    print(
        f"{run(create_session('corpus-pipeline'), arguments.tables, arguments.output).count()} documents encoded"
    )
