"""Scans texts for credentials.

Three patterns find assignments to names such as ``password``, cloud access
keys and long hexadecimal strings.  Beyond these, a string that follows a
sensitive word is reported when it is new to its surroundings: zstandard, primed
with a dictionary of identifiers and code words, compresses the text before the
string with and without it, and a secret costs nearly as much as a random string
of the same kind of characters.
"""

from __future__ import annotations

import re
from functools import lru_cache
from hashlib import sha256

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

ASSIGN = re.compile(r"""(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", re.I | re.A)
ACCESS = re.compile(r"AKIA[A-Z0-9]+")
HEX = re.compile(r"[0-9a-f]{32,}")
MIN_ASSIGNED, MIN_ACCESS = 8, 16

# Words that announce a credential, then up to three signs or short words, then a long run of key characters.
SENSITIVE = re.compile(
    r"(?:auth|bearer|cert|cookie|credential|key|login|private|pwd|session|signature|pass|secret|token)"
    r"[a-z_]{0,12}[^A-Za-z0-9]{1,6}(?:[a-z]{1,8}[^A-Za-z0-9]{1,4}){0,2}([A-Za-z0-9+/_=-][A-Za-z0-9+/_=.-]{18,}[A-Za-z0-9+/_=-])", re.I | re.A)
# A private key from its header to its footer; the lines between are the candidate.
KEY_BLOCK = re.compile(r"-----BEGIN ([A-Z0-9 ]{0,40}PRIVATE KEY(?: BLOCK)?)-----\s*+((?:[^-]|-(?!----))++)-----END \1-----", re.A)
CONTEXT_CHARS = 400
MIN_NOVELTY = 0.93  # of what a random string of the same characters costs
HEX_DIGITS = re.compile("[0-9A-Fa-f-]+")

# Identifiers and code words that stand near credentials without being secret.
IDENTIFIERS = """
access account address admin algorithm application authorization authenticate basic begin bearer callback certificate
class client config connection const content cookie create credential database debug decode default define delete
description digest domain element else encode encryption endpoint environment error example export expires false
fingerprint function generate github header hostname identifier import include index instance integer interface
keystore language length localhost login manager message method module namespace null number object option package
parameter passphrase password placeholder plaintext private process production profile property protocol provider public
refresh repository request resource response return review script secret security select server service session setting
signature source static status storage string struct template testing timeout token true undefined update username
validate value variable version window your-key-here changeme xxxxxxxxxxxxxxxx 0123456789 abcdefghijklmnopqrstuvwxyz
""".encode()

KINDS = ("assign", "access", "hex", "novel")
Span = tuple[int, int, int]  # start, place in KINDS, end

_FOUND = "n_assign long, n_access long, n_hex long, n_novel long, base_sha256 string, spans string"


@lru_cache(maxsize=1)
def _compressor():
    import zstandard

    return zstandard.ZstdCompressor(
        level=3, dict_data=zstandard.ZstdCompressionDict(IDENTIFIERS, dict_type=zstandard.DICT_TYPE_RAWCONTENT))


def novelty(before: str, candidate: str) -> float:
    """Compressed bytes that a string adds to the text before it, per byte of the string."""
    size = lambda text: len(_compressor().compress(text.encode()))
    return (size(before + candidate) - size(before)) / len(candidate)


def random_cost(candidate: str) -> float:
    """Bytes that a character of a random string takes: a hexadecimal digit half a byte, others one of 64 signs."""
    return (4 if HEX_DIGITS.fullmatch(candidate) else 6) / 8


def pattern_spans(text: str) -> list[Span]:
    """Matches of the three patterns, by start."""
    spans = [(m.start(), 0, m.end()) for m in ASSIGN.finditer(text) if len(m[2]) >= MIN_ASSIGNED]
    if "AKIA" in text:
        spans += [(m.start(), 1, m.end()) for m in ACCESS.finditer(text) if len(m[0]) >= MIN_ACCESS]
    spans += [(m.start(), 2, m.end()) for m in HEX.finditer(text)]
    return sorted(spans)


def novel_spans(text: str, known: list[Span]) -> list[Span]:
    """Strings after sensitive words that are mixed from letters and digits and new to their surroundings."""
    spans = []
    blocks = [(match.start(2), match.start(2) + len(match[2].rstrip())) for match in KEY_BLOCK.finditer(text)] if "PRIVATE KEY" in text else []
    within = lambda start, end: any(a < end and start < b for a, b in blocks)
    for start, end in sorted(blocks + [span for match in SENSITIVE.finditer(text) if not within(*(span := match.span(1)))]):
        value = text[start:end]
        if (any(a < end and start < b for a, _, b in known) or not re.search("[0-9]", value)
                or not re.search("[A-Za-z]", value)):
            continue
        if novelty(text[max(0, start - CONTEXT_CHARS):start], value) >= MIN_NOVELTY * random_cost(value):
            spans.append((start, 3, end))
    return spans


def _joined(spans: list[Span]) -> str:
    return ",".join(f"{KINDS[kind]}:{start}:{end}" for start, kind, end in spans)


def secret_spans(text: Column) -> Column:
    """A struct of counts per kind and the spans found, as ``kind:start:end`` in code points.

    ``base_sha256`` is the SHA-256 of the pattern matches alone.  Null counts as empty.
    """
    @F.arrow_udf(_FOUND)
    def scan(texts: pa.Array) -> pa.Array:
        rows = []
        for text in texts:
            text = text.as_py() or ""
            base = pattern_spans(text)
            novel = novel_spans(text, base)
            counts = [sum(kind == k for _, kind, _ in base) for k in range(3)]
            rows.append((*counts, len(novel), sha256(_joined(base).encode()).hexdigest(), _joined(sorted(base + novel))))
        columns = list(zip(*rows)) or [()] * 6
        return pa.StructArray.from_arrays(
            [pa.array(column, pa.int64() if i < 4 else pa.string()) for i, column in enumerate(columns)],
            [field.split()[0] for field in _FOUND.split(", ")])

    return scan(text)


def find_secrets(documents: DataFrame) -> DataFrame:
    """One row per document: doc_id and the fields of ``secret_spans``.

    Repeated rows are scanned each and an empty table gives no rows.
    """
    return documents.select("doc_id", secret_spans(F.col("text")).alias("found")).select("doc_id", "found.*")
