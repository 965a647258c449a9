"""Conventions shared by the corpus operators.

Documents are told apart by an integer id.  A document without one ranks after
all others, and documents without one are equals: none comes before another.
Rows that share an id are one document with several texts; each row is judged
by its own text.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from quoteloom.session import new_run_dir

NO_ID = (1 << 63) - 1


def rank_of(doc_id: Column) -> Column:
    """The id as a number to compare and join by, never null."""
    return F.coalesce(doc_id.cast("long"), F.lit(NO_ID))


def whole_rows(documents: DataFrame, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """Columns ``rank``, ``text`` and ``row`` (the whole row), so that no column of the table can clash."""
    return documents.select(
        rank_of(documents[id_column]).alias("rank"), documents[text_column].alias("text"),
        F.struct(*[documents[name] for name in documents.columns]).alias("row"))


def with_text(row: str, text: Column, columns: list[str], text_column: str = "text") -> list[Column]:
    """The columns of a packed row with a new text and, where the table has it, its length ``n_chars``."""
    new = {text_column: text, "n_chars": F.char_length(text).cast("long")}
    return [new.get(name, F.col(row)[name]).alias(name) for name in columns]


def text_digest(text: Column) -> Column:
    """16 bytes that tell texts apart; null for a null text."""
    return F.unhex(F.md5(text.cast("binary")))


def written(frame: DataFrame, job: str) -> DataFrame:
    """The frame as a table in the cluster's shared folder, read back with the same columns.

    This cuts the lineage: a lost executor costs no earlier stage, and rows
    stay as they were first computed.
    """
    path = new_run_dir(frame.sparkSession, job)
    frame.write.parquet(path)
    return frame.sparkSession.read.schema(frame.schema).parquet(path)
