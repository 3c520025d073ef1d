"""Corpus-wide deduplication of repeated lines, such as banners and signatures, using only built-in functions."""

import string

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from hypsomap.llm.documents import (
    select_keyed_texts,
    lower_ascii,
    text_or_empty,
    unique_column_name,
    join_document_results,
)
from hypsomap.operators.skew import Lookup
from hypsomap.runtime.storage import checkpoint

# Use two hashes: a corpus can have 10^12 lines, enough for a single 64-bit hash to collide.
_HASH_COLUMNS = ["hash_high", "hash_low"]


def drop_repeated_lines(
    docs: DataFrame,
    min_chars: int = 40,
    min_documents: int = 5,
    id_column: str = "doc_id",
    text_column: str = "text",
) -> DataFrame:
    """Remove repeated lines from each text and add ``n_lines`` (the original count) and ``n_dropped``.

    Lines are split on ``\\n`` and compared after trimming whitespace and lowercasing ASCII letters. A line is
    repeated if it has at least ``min_chars`` code points and occurs under at least ``min_documents`` distinct ids.
    It is retained only in the document with the largest id.

    All rows and other columns are preserved; existing ``n_lines`` and ``n_dropped`` columns are overwritten. A null
    or empty text counts as one empty line and is returned unchanged. Rows with the same id count as one document.
    Rows with a null id do not count towards ``min_documents`` and have all repeated lines removed.
    """
    annotated_df, dropped_column, lines_column = _with_dropped_positions(
        docs, min_chars, min_documents, id_column, text_column
    )
    return annotated_df.withColumns(
        {
            text_column: _rebuild_text(text_column, dropped_column, lines_column),
            "n_lines": F.size(lines_column).cast("long"),
            "n_dropped": F.coalesce(
                F.array_size(F.col(dropped_column)["positions"]), F.lit(0)
            ).cast("long"),
        }
    ).drop(dropped_column, lines_column)


def strip_repeated_lines(
    docs: DataFrame,
    min_chars: int = 40,
    min_documents: int = 5,
    id_column: str = "doc_id",
    text_column: str = "text",
    length_column: str | None = None,
) -> DataFrame:
    """Like ``drop_repeated_lines``, but add no columns and update ``length_column``, if given, for modified texts."""
    annotated_df, dropped_column, lines_column = _with_dropped_positions(
        docs, min_chars, min_documents, id_column, text_column
    )
    cleaned_df = annotated_df.withColumn(
        text_column, _rebuild_text(text_column, dropped_column, lines_column)
    )
    if length_column:
        length = F.when(F.isnull(dropped_column), F.col(length_column)).otherwise(
            F.length(text_column)
        )
        cleaned_df = cleaned_df.withColumn(length_column, length)
    return cleaned_df.drop(dropped_column, lines_column)


def _with_dropped_positions(
    docs: DataFrame,
    min_chars: int,
    min_documents: int,
    id_column: str,
    text_column: str,
) -> tuple[DataFrame, str, str]:
    """Add a struct of line ``positions`` to drop and an array of lines; return the DataFrame and both column names."""
    line_hashes_df = checkpoint(
        _hash_lines(select_keyed_texts(docs, id_column, text_column), min_chars)
    )
    repeated_lines_df = (
        line_hashes_df.groupBy(_HASH_COLUMNS)
        .agg(
            F.count_distinct("document.id").alias("n_documents"),
            F.max("document.id").alias("keeper"),
        )
        .filter(F.col("n_documents") >= min_documents)
        .drop("n_documents")
    )
    dropped_positions_df = (
        Lookup.of(repeated_lines_df, _HASH_COLUMNS)
        .join(line_hashes_df, spread_by="document, position", how="inner")
        .filter("NOT (document.id <=> keeper)")
        .groupBy("document")
        .agg(F.collect_set("position").alias("positions"))
    )
    dropped_column = unique_column_name(docs, "loss")
    lines_column = unique_column_name(docs, "lines")
    annotated_df = join_document_results(
        docs, dropped_positions_df, dropped_column, id_column, text_column
    )
    return (
        annotated_df.withColumn(
            lines_column, F.split(text_or_empty(text_column), "\n")
        ),
        dropped_column,
        lines_column,
    )


def _rebuild_text(text_column: str, dropped_column: str, lines_column: str) -> Column:
    kept_positions = F.array_except(
        F.sequence(F.lit(0), F.size(lines_column) - 1),
        F.col(dropped_column)["positions"],
    )
    rebuilt_text = F.array_join(
        F.transform(kept_positions, lambda position: F.col(lines_column)[position]),
        "\n",
    )
    return F.when(F.isnull(dropped_column), F.col(text_column)).otherwise(rebuilt_text)


def _hash_lines(texts_df: DataFrame, min_chars: int) -> DataFrame:
    """Return the document key, position and hash of each normalised line with at least ``min_chars`` characters."""
    return (
        texts_df.select(
            "document", F.posexplode(F.split("text", "\n")).alias("position", "line")
        )
        .withColumn("line", F.btrim("line", F.lit(string.whitespace)))
        .filter(F.length("line") >= min_chars)
        .withColumn("line", lower_ascii(F.col("line")))
        .selectExpr(
            "document",
            "position",
            "xxhash64(line) AS hash_high",
            "xxhash64(1, line) AS hash_low",
        )
    )
