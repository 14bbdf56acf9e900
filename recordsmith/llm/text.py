"""Column expressions on text that the corpus operators share."""

from __future__ import annotations

import string
from collections.abc import Iterator

from pyspark.sql import Column
from pyspark.sql import functions as F

WORD = r"[^\x20\x09-\x0D]+"

# UTF-8 bytes of letters, digits and all characters beyond ASCII stay, A-Z as a-z; others become spaces.
LETTERS = bytes(c | 32 if 65 <= c <= 90 else c if 48 <= c <= 57 or 97 <= c <= 122 or c >= 128 else 32 for c in range(256))


def letter_words(text: str, at_once: int = 4_000_000) -> Iterator[list[bytes]]:
    """Runs of letters, digits and non-ASCII characters, A-Z lower-cased, in lists of about ``at_once`` bytes of text."""
    plain = text.encode("utf-8", "surrogatepass").translate(LETTERS)
    at = 0
    while at < len(plain):
        end = plain.find(b" ", at + at_once)
        end = len(plain) if end < 0 else end
        yield plain[at:end].split()
        at = end


def lower_ascii(text: Column) -> Column:
    """Lower-case A-Z and nothing else. Plain ASCII text takes the faster way."""
    plain = F.octet_length(text) == F.char_length(text)
    return F.when(plain, F.lower(text)).otherwise(F.translate(text, string.ascii_uppercase, string.ascii_lowercase))


def word_count(text: Column) -> Column:
    """Number of words between ASCII white space; 0 for a null text."""
    return F.coalesce(F.regexp_count(text, F.lit(WORD)), F.lit(0)).cast("long")
