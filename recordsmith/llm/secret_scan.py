"""Secrets in text: known formats, and strings that compression cannot explain.

Besides fixed patterns, every long mixed string that follows a sensitive word
is measured: how many more bytes does a compressor need for it, once it has
seen a dictionary of common identifiers and the text around the string? Names,
paths and repeated values cost little; random keys cost nearly all their
information and are reported.
"""

from __future__ import annotations

import functools
import re
from collections.abc import Iterator

import pyarrow as pa
import zstandard
from pyspark.sql import DataFrame
from pyspark.sql import types as T

from recordsmith.llm.token_cache import key_array, keyed, keyed_batches

ASSIGN = re.compile(
    r"""(?i:password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", re.ASCII)
ASSIGN_WORDS = ("password", "passwd", "secret", "token", "apikey", "api_key")
ACCESS = re.compile(r"AKIA[A-Z0-9]{16,}")
HEX = re.compile(r"(?<![0-9a-f])[0-9a-f]{24,}")
BASE_KINDS = ["assign", "access", "hex"]

SENSITIVE_WORDS = ("passw", "secret", "token", "credential", "private", "auth", "bearer", "api", "signature")
SENSITIVE = re.compile(r"(?i:passw|secret|token|credential|private|auth|bearer|api.?key|signature)", re.ASCII)
START = re.compile(r"(?<![A-Za-z0-9+/_-])[A-Za-z0-9+/_-]{16}")
# An equals sign parts a name from its value; only at the end it is padding and belongs to the string.
CANDIDATE = re.compile(r"(?=[A-Za-z+/_-]*+[0-9])(?=[0-9+/_-]*+[A-Za-z])[A-Za-z0-9+/_-]{16,}+(?:=++(?![A-Za-z0-9+/_-]))?+")
NEARBY = 60  # characters from a sensitive word to the string
AROUND = 1000  # characters on either side that the compressor has seen
NOVEL = 0.55  # compressed bytes for each character from which a string counts as random

# Names and values that code and settings repeat.
IDENTIFIERS = """
access account address admin algorithm application auth authorization backend base64 bearer branch bucket build cache
callback certificate class client client_id client_secret cluster com config configuration connection const container
content context cookie credentials database debug default description development directory docker document domain
email enabled encoding endpoint environment error example export expires false file filename filter function github
grant_type handler hash header host hostname http https identifier import index instance integer interface json key
label language latest library license local localhost location login logging master message metadata method module
name namespace network null object oauth option organization package parameter password path permission platform
plugin policy port primary private production profile project property protocol provider proxy public python query
redirect_uri reference region release repository request resource response return role root schema scope script
secret security self server service session setting signature source static status storage string subnet system
table target template test timeout timestamp token true type undefined update upload url user username uuid value
variable version virtual volume warning webhook website workspace 0123456789 abcdefghijklmnopqrstuvwxyz
"""


@functools.lru_cache(maxsize=1)
def _compressor() -> zstandard.ZstdCompressor:
    words = zstandard.ZstdCompressionDict(IDENTIFIERS.encode(), dict_type=zstandard.DICT_TYPE_RAWCONTENT)
    return zstandard.ZstdCompressor(level=9, dict_data=words, write_content_size=False, write_dict_id=False)


def novelty(text: str, start: int, end: int) -> float:
    """Extra compressed bytes for each character of a string, given the text around it."""
    around = (text[max(0, start - AROUND) : start] + "\n" + text[end : end + AROUND] + "\n").encode("utf-8", "replace")
    size = lambda data: len(_compressor().compress(data))
    return (size(around + text[start:end].encode()) - size(around)) / max(1, end - start)


def find_spans(text: str) -> list[tuple[str, int, int, float | None]]:
    """(kind, start, end, novelty) by start, then kind; known formats have no novelty."""
    lowered = text.lower() if text.isascii() else text.translate(LOWER)
    found: list[tuple[str, int, int, float | None]] = []
    if any(word in lowered for word in ASSIGN_WORDS):
        found += [("assign", *m.span(), None) for m in ASSIGN.finditer(text) if len(m[1]) >= 6]
    if "AKIA" in text:
        found += [("access", *m.span(), None) for m in ACCESS.finditer(text)]
    found += [("hex", *m.span(), None) for m in HEX.finditer(text)]
    base, reach = sorted(found, key=lambda s: s[1]), 0
    at = 0
    for word in SENSITIVE.finditer(text) if any(w in lowered for w in SENSITIVE_WORDS) else ():
        for start in START.finditer(text, max(word.end(), reach), word.end() + NEARBY + 16):
            if start.start() < reach or not (m := CANDIDATE.match(text, start.start())):
                continue
            reach = m.end()
            while at < len(base) and base[at][2] <= m.start():
                at += 1
            if at < len(base) and base[at][1] < m.end():
                continue  # a known format covers it
            if (extra := novelty(text, *m.span())) >= NOVEL:
                found.append(("novel", *m.span(), round(extra, 3)))
    kinds = [*BASE_KINDS, "novel"]
    return sorted(found, key=lambda s: (s[1], kinds.index(s[0])))


LOWER = {ord(c): c.lower() for c in "ABCDEFGHIJKLMNOPQRSTUVWXYZ"}
SPANS = T.ArrayType(T.StructType([
    T.StructField("kind", T.StringType()), T.StructField("start", T.IntegerType()), T.StructField("end", T.IntegerType()),
    T.StructField("novelty", T.DoubleType()),
]))


def find_secrets(docs: DataFrame, key: str = "doc_id", text: str = "text") -> DataFrame:
    """Spans of likely secrets in every whole text.

    Returns ``key`` and ``spans``, an array of (kind, start, end, novelty) by
    start, then kind, in characters, end exclusive. Kinds: ``assign`` (a value of
    6 or more characters given to a password, secret, token or API key),
    ``access`` (cloud access key ids), ``hex`` (24 or more hexadecimal digits)
    and ``novel`` (a string after a sensitive word that compression cannot
    explain). A null or empty text has no spans; repeated rows stay repeated;
    other columns are not read.
    """
    rows, key_field = keyed(docs, key, text)
    schema = T.StructType([key_field, T.StructField("spans", SPANS)])
    arrow_spans = pa.list_(pa.struct([("kind", pa.string()), ("start", pa.int32()), ("end", pa.int32()), ("novelty", pa.float64())]))

    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for keys, texts in keyed_batches(batches):
            spans = [[dict(zip(("kind", "start", "end", "novelty"), s)) for s in find_spans(t)] for t in texts]
            yield pa.RecordBatch.from_arrays([key_array(keys, key_field), pa.array(spans, arrow_spans)], names=[key, "spans"])

    return rows.mapInArrow(scan, schema)
