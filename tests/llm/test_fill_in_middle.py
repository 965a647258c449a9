"""Texts with their middle moved to the end, against a plain-Python version and an exact round trip."""

from __future__ import annotations

import hashlib
import re
from collections import Counter

from pyspark.sql import functions as F

from quoteloom.llm.fill_in_middle import middle_last, restored

UNIT = re.compile("[A-Za-z]+|[^A-Za-z]")

# Made-up texts: marks, near-marks, surrogate pairs, line ends and long runs.
TEXTS = ["", None, "one", "two words", "a<P>b", "x<S", "<", "<M", ">P<", "$1 \\2 \\E", "é́ 🙂🙂 z\r\n\n end", " " * 5000,
         "word " * 200_000, "a" * 1_000_000, "🙂" * 300_000, "\x00 a \x00"]


def moved(doc_id, text):
    text = text or ""
    units = UNIT.findall(text)
    digest = hashlib.sha256(f"1:{'' if doc_id is None else doc_id}".encode()).hexdigest()
    h1, h2, h3, h4 = (int(digest[8 * i:8 * i + 8], 16) for i in range(4))
    a, b = sorted((h1 % (len(units) + 1), h2 % (len(units) + 1)))
    if not text or any(mark in text for mark in ("<P>", "<S>", "<M>")) or h3 % 100 >= 90:
        return len(units), "plain", None, None, text
    prefix, middle, suffix = ("".join(part) for part in (units[:a], units[a:b], units[b:]))
    form, output = ("spm", f"<S>{suffix}<P>{prefix}<M>{middle}") if h4 % 100 < 20 else ("psm", f"<P>{prefix}<S>{suffix}<M>{middle}")
    return len(units), form, len(prefix), len(middle), output


def test_texts_are_cut_as_a_plain_version_cuts_them_and_come_back(spark):
    rows = [(None if i == 7 else i, TEXTS[i % len(TEXTS)], "clash") for i in range(20 * len(TEXTS)) if i < 32 or len(TEXTS[i % len(TEXTS)] or "") < 9999]
    rows.append(rows[3])
    table = spark.createDataFrame(rows, "doc_id long, text string, output string").repartition(8)
    found = middle_last(table).withColumn("restored", restored(F.col("output"), F.col("form"))).collect()
    columns = ("doc_id", "n", "form", "prefix_chars", "middle_chars", "output")
    assert Counter(tuple(row[c] for c in columns) for row in found) == Counter((i, *moved(i, text)) for i, text, _ in rows)
    assert all(row.restored == row.text for row in found)
    assert {row.form for row in found} == {"plain", "psm", "spm"}


def test_an_empty_table_gives_no_rows(spark):
    assert middle_last(spark.createDataFrame([], "doc_id long, text string")).collect() == []
