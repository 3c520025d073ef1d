"""Queries that run each corpus operator on its full table with production settings.

Each query takes a Spark session and the tables' directory, and returns one compact row per input row, with long
texts and id arrays replaced by digests.
"""

import os
from importlib import resources

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from hypsomap.llm.articles import extract_articles
from hypsomap.llm.decontamination import flag_contamination
from hypsomap.llm.documents import text_or_empty
from hypsomap.llm.languages import LanguageModel, identify_languages, fit_language_model
from hypsomap.llm.licenses import scan_licenses
from hypsomap.llm.line_dedup import drop_repeated_lines
from hypsomap.llm.sentence_pieces import encode_pieces
from hypsomap.llm.simhash import group_near_duplicates
from hypsomap.llm.token_shards import write_token_shards
from hypsomap.llm.top_k import top_k_inner_products
from hypsomap.llm.toxicity import fit_toxicity_model, score_toxicity
from hypsomap.runtime.storage import new_scratch_folder
from hypsomap.sources.tables import Source, get_table_path

SENTENCEPIECE_MODEL_FILE = "piece_bpe_32k.model"
BYTE_LEVEL_TOKENIZER_FILE = "byte_bpe_50k.json"
END_OF_DOCUMENT_ID = 2
TOXICITY_THRESHOLD = 0.7

# Equivalent DuckDB SQL for three of the queries, written against views named after the tables.
LICENSE_PHRASES_SQL, DEDUPLICATED_LINES_SQL, NEAREST_VECTORS_SQL = (
    (resources.files(__package__) / "sql" / f"{name}.sql").read_text("utf-8")
    for name in ("license_phrases", "deduplicated_lines", "nearest_vectors")
)


def read_corpus_table(
    spark: SparkSession, source: Source, table_name: str
) -> DataFrame:
    return spark.read.parquet(get_table_path(source, table_name))


def resolve_tokenizer_path(filename: str, tokenizer_dir: str | None = None) -> str:
    """Return the path of a file in ``tokenizer_dir``, which defaults to the ``TOKENIZER_DIR`` environment variable."""
    return os.path.join(tokenizer_dir or os.environ["TOKENIZER_DIR"], filename)


def is_held_out() -> Column:
    """Flag the third of the documents held out for evaluation. Their labels must not be used for training."""
    return F.coalesce(
        F.crc32(F.col("doc_id").cast("string")) % 3 == 1, F.lit(False)
    ).alias("held_out")


def fit_corpus_language_model(docs: DataFrame) -> LanguageModel:
    return fit_language_model(docs.filter(~is_held_out()))


def license_report(spark: SparkSession, source: Source) -> DataFrame:
    """Return each document's licence labels, with the count and the first and last positions of base phrase matches."""
    base_detections = F.filter("detections", lambda detection: detection.base)
    return scan_licenses(read_corpus_table(spark, source, "documents")).select(
        "doc_id",
        "n_words",
        F.size(base_detections).cast("long").alias("n_base"),
        F.array_min(base_detections["first_word"]).alias("first_word"),
        F.array_max(base_detections["first_word"]).alias("last_word"),
        F.array_join(
            F.sort_array(F.array_distinct(base_detections["label"])), ","
        ).alias("base_labels"),
        F.array_join("labels", ",").alias("labels"),
        "score",
    )


def deduplicated_lines(spark: SparkSession, source: Source) -> DataFrame:
    """Return each document's total and dropped line counts, and a digest of its deduplicated text."""
    return drop_repeated_lines(read_corpus_table(spark, source, "documents")).select(
        "doc_id",
        "n_lines",
        "n_dropped",
        F.sha2(text_or_empty("text"), 256).alias("kept_sha256"),
    )


def nearest_vectors(spark: SparkSession, source: Source) -> DataFrame:
    """Return the five nearest neighbours by inner product of every embedding whose id is divisible by 50."""
    embeddings_df = read_corpus_table(spark, source, "embeddings")
    return top_k_inner_products(embeddings_df.filter("vec_id % 50 = 0"), embeddings_df)


def toxicity_scores(spark: SparkSession, source: Source) -> DataFrame:
    """Score each document's toxicity with a model trained without the held-out labels."""
    docs = read_corpus_table(spark, source, "documents")
    model = fit_toxicity_model(
        docs, read_corpus_table(spark, source, "labels").filter(~is_held_out())
    )
    predicted = (F.col("score") >= TOXICITY_THRESHOLD).cast("int")
    return score_toxicity(docs, model).select(
        "doc_id", is_held_out(), "score", predicted.alias("predicted")
    )


def benchmark_contamination(spark: SparkSession, source: Source) -> DataFrame:
    """Flag documents that contain benchmark items and list the matching item ids."""
    docs, benchmark_df = (
        read_corpus_table(spark, source, name) for name in ("documents", "benchmark")
    )
    flagged_df = flag_contamination(docs, benchmark_df)
    return flagged_df.select(
        "doc_id", "contaminated", "item_ids", "coverage", "reparameterised"
    )


def near_duplicate_groups(spark: SparkSession, source: Source) -> DataFrame:
    """Return each document's SimHash fingerprint and the smallest id in its near-duplicate group."""
    return group_near_duplicates(
        read_corpus_table(spark, source, "documents")
    ).withColumn("fingerprint", F.lower(F.lpad(F.hex("fingerprint"), 16, "0")))


def piece_digests(
    spark: SparkSession, source: Source, tokenizer_dir: str | None = None
) -> DataFrame:
    """Return digests of each document's SentencePiece ids and decoded text."""
    docs = read_corpus_table(spark, source, "documents")
    encoded_df = encode_pieces(
        docs,
        resolve_tokenizer_path(SENTENCEPIECE_MODEL_FILE, tokenizer_dir),
        with_decoded=True,
    )
    return encoded_df.select("doc_id", *piece_digest_columns())


def piece_digest_columns() -> list[Column]:
    return [
        F.size("ids").cast("long").alias("n_tokens"),
        F.sha2(F.array_join(F.col("ids").cast("array<string>"), ","), 256).alias(
            "ids_sha256"
        ),
        F.sha2("decoded", 256).alias("decoded_sha256"),
    ]


def predicted_languages(spark: SparkSession, source: Source) -> DataFrame:
    """Predict each document's language using prototypes fitted without the held-out documents."""
    docs = read_corpus_table(spark, source, "documents")
    return identify_languages(docs, fit_corpus_language_model(docs)).select(
        "doc_id", is_held_out(), "lang_pred", "score"
    )


def page_texts(spark: SparkSession, source: Source) -> DataFrame:
    """Return the main text of each web page and its length."""
    articles_df = extract_articles(read_corpus_table(spark, source, "pages"))
    return articles_df.withColumn("n_chars", F.length("text").cast("long"))


def token_shard_digests(
    spark: SparkSession,
    source: Source,
    output_dir: str | None = None,
    tokenizer_dir: str | None = None,
) -> DataFrame:
    """Write the documents as token shards, then read back each document's offset, token count and checksum."""
    shards = write_token_shards(
        read_corpus_table(spark, source, "documents"),
        output_dir or new_scratch_folder(spark),
        resolve_tokenizer_path(BYTE_LEVEL_TOKENIZER_FILE, tokenizer_dir),
        END_OF_DOCUMENT_ID,
    )
    return shards.documents().select(
        "doc_id", "start", "n_tokens", F.crc32("ids").alias("ids_crc32")
    )
