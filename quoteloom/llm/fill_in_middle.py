"""Fill-in-the-middle training texts.

A text is a run of units: words of ASCII letters, or single other characters.
It is cut at two random places between units, and its middle is moved to the
end behind marks, so that a model learns to fill gaps.  Counted quantifiers cut
the text: the number of units gives a pattern for each row that captures all
three parts in one match.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

PREFIX, SUFFIX, MIDDLE = "<P>", "<S>", "<M>"
UNIT = "[A-Za-z]++|[^A-Za-z]"

# What the parts of each form look like in the output, and how they go back together.
_LAYOUT = {"psm": f"{PREFIX}$1{SUFFIX}$3{MIDDLE}$2", "spm": f"{SUFFIX}$3{PREFIX}$1{MIDDLE}$2"}
_PARTS = {"psm": (rf"(?s)\A{PREFIX}(.*?){SUFFIX}(.*?){MIDDLE}(.*)\z", "$1$3$2"),
          "spm": (rf"(?s)\A{SUFFIX}(.*?){PREFIX}(.*?){MIDDLE}(.*)\z", "$2$3$1")}


def _draw(doc_id: Column, seed: int, number: int) -> Column:
    """The ``number``-th (from 0) unsigned 32-bit random number of a document."""
    digest = F.sha2(F.concat(F.lit(f"{seed}:"), F.coalesce(doc_id.cast("string"), F.lit(""))).cast("binary"), 256)
    return F.conv(F.substring(digest, 8 * number + 1, 8), 16, 10).cast("long")


def middle_last(documents: DataFrame, seed: int = 1, plain_percent: int = 10, suffix_first_percent: int = 20) -> DataFrame:
    """One row per document: doc_id, n, form, prefix_chars, middle_chars, text and output.

    ``n`` counts the text's units.  ``form`` is ``psm`` (prefix, suffix,
    middle), ``spm`` (suffix first) or ``plain``: the text as it stands, for
    ``plain_percent`` of the documents, empty texts and texts that hold a mark.
    The lengths are in characters, null for plain texts.  The cuts depend on the
    seed and the id alone.  Null texts count as empty, documents without an id
    all draw the same numbers, repeated rows give a row each, an empty table
    gives no rows, and further columns are not read.
    """
    draw = lambda number: _draw(F.col("doc_id"), seed, number)
    plain = (F.length("text") == 0) | (draw(2) % 100 >= 100 - plain_percent)
    for mark in (PREFIX, SUFFIX, MIDDLE):
        plain |= F.contains(F.col("text"), F.lit(mark))
    form = F.when(plain, "plain").when(draw(3) % 100 < suffix_first_percent, "spm").otherwise("psm")
    counted = documents.select("doc_id", F.coalesce("text", F.lit("")).alias("text")).select(
        "doc_id", "text", F.regexp_count("text", F.lit(UNIT)).cast("long").alias("n"), form.alias("form"))

    one, other = draw(0) % (F.col("n") + 1), draw(1) % (F.col("n") + 1)
    cut = counted.withColumns({"first": F.least(one, other), "second": F.greatest(one, other)})
    pattern = F.format_string(rf"(?s)\A((?:{UNIT}){{%d}}+)((?:{UNIT}){{%d}}+)(.*)\z", "first", F.col("second") - F.col("first"))
    moved = F.when(F.col("form") == "plain", F.col("text"))
    for name, layout in _LAYOUT.items():
        moved = moved.when(F.col("form") == name, F.regexp_replace("text", pattern, F.lit(layout)))
    placed = cut.select("doc_id", "n", "form", "text", moved.alias("output"))

    at = {mark: F.instr("output", mark) for mark in (PREFIX, SUFFIX, MIDDLE)}
    after_prefix = F.when(F.col("form") == "psm", at[SUFFIX]).when(F.col("form") == "spm", at[MIDDLE])
    prefix_chars = after_prefix - at[PREFIX] - len(PREFIX)
    middle_chars = F.when(F.col("form") != "plain", F.length("output") - at[MIDDLE] - len(MIDDLE) + 1)
    return placed.select("doc_id", "n", "form", prefix_chars.cast("long").alias("prefix_chars"),
                         middle_chars.cast("long").alias("middle_chars"), "text", "output")


def restored(output: Column, form: Column) -> Column:
    """The text that an output of the given form was made from."""
    text = output
    for name, (pattern, order) in _PARTS.items():
        text = F.when(form == name, F.regexp_replace(output, F.lit(pattern), F.lit(order))).otherwise(text)
    return text
