"""Column expressions and joins shared by the document operators."""

import string

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from hypsomap.runtime.broadcasts import broadcast_if_small


def text_or_empty(name: str) -> Column:
    return F.coalesce(F.col(name), F.lit(""))


def lower_ascii(text: Column) -> Column:
    """Lowercase ASCII letters only. ``translate`` is slow, so it is used only for texts with non-ASCII characters."""
    return F.when(F.octet_length(text) == F.length(text), F.lower(text)).otherwise(
        F.translate(text, string.ascii_uppercase, string.ascii_lowercase)
    )


def unique_column_name(df: DataFrame, name: str) -> str:
    """Return a temporary column name that does not collide with any column of ``df``."""
    existing_names = {column.lower() for column in df.columns}
    while name in existing_names:
        name = f"_{name}"
    return name


def document_key(id_column: str, text_column: str) -> Column:
    """Build the join key for per-document results. It is a struct, so equality holds even if the id is null.

    The text hash distinguishes different texts that share an id.
    """
    return F.struct(
        F.col(id_column).alias("id"),
        F.xxhash64(text_or_empty(text_column)).alias("text_hash"),
    )


def select_keyed_texts(docs: DataFrame, id_column: str, text_column: str) -> DataFrame:
    """Select each row's key as ``document`` and its ``text``, with null texts replaced by empty strings."""
    return docs.select(
        document_key(id_column, text_column).alias("document"),
        text_or_empty(text_column).alias("text"),
    )


def join_document_results(
    docs: DataFrame,
    results: DataFrame,
    result_column: str,
    id_column: str,
    text_column: str,
) -> DataFrame:
    """Left join ``results`` to ``docs`` as the struct ``result_column``, which is null for unmatched documents.

    ``results`` must have at most one row per ``document``. Texts are shuffled only if it is too large to broadcast.
    """
    result_structs = broadcast_if_small(
        results.select(F.struct("*").alias(result_column))
    )
    return docs.join(
        result_structs,
        document_key(id_column, text_column) == F.col(result_column)["document"],
        "left",
    )
