"""Personal data in text: patterns propose spans, checksums confirm them, context adjusts their score.

All of it is column expressions. Patterns use possessive repeats and start only
where a run of their characters starts, so long runs cost no more than others.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

EMAIL = r"(?:(?<![A-Za-z0-9._%+-])|\G)[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++"
IP = r"(?<![0-9])[0-9]++\.[0-9]++\.[0-9]++\.[0-9]++"
BYTE = r"0*(?:25[0-5]|2[0-4][0-9]|1[0-9][0-9]|[0-9]{1,2})"
IP_BYTES = rf"^(?:{BYTE}\.){{3}}{BYTE}$"
DIGIT_RUN = r"(?<![0-9])(?<![0-9][ -])[0-9](?:[ -]?[0-9]){%d,%d}+(?![ -]?[0-9])"
CARD = DIGIT_RUN % (15, 18)
SHORT_CARD = DIGIT_RUN % (12, 14)
PHONE = r"\+[0-9][ ().0-9-]+[0-9]"

# Characters of an account number by country. What follows one may look like more of it: a currency, a capitalised word.
IBAN_COUNTRIES = {
    15: "NO", 16: "BE", 18: "DK FI FK FO GL NL SD", 19: "MK SI", 20: "AT BA EE KZ LT LU MN XK", 21: "CH HR LI LV",
    22: "BG BH CR DE GB GE IE ME RS VA", 23: "AE GI IL IQ OM SO TL", 24: "AD CZ ES MD PK RO SA SE SK TN VG",
    25: "AO CV GW LY MZ PT ST", 26: "DZ IR IS TR",
    27: "BI BL CF CG CM DJ FR GA GF GP GQ GR IT KM MC MF MG MQ MR NC PF PM RE SM TD TF WF YT",
    28: "AL AZ BF BJ BY CI CY DO GT HN HU LB MA ML NE NI PL SN SV TG", 29: "BR EG PS QA UA", 30: "JO KW MU YE", 31: "MT SC",
    32: "LC", 33: "RU",
}
IBAN = r"(?<![A-Za-z0-9])(?:%s)(?![A-Za-z0-9])" % "|".join(
    rf"(?:{codes.replace(' ', '|')})[0-9]{{2}}(?: ?[A-Z0-9]){{{size - 4}}}+" for size, codes in IBAN_COUNTRIES.items())

# Words that often stand before the data itself.
CONTEXT = {
    "email": "mail|contact|write to",
    "ip": "ip|host|server|address",
    "card": "card|visa|mastercard|payment|credit|debit",
    "phone": "phone|call|tel|fax|mobile",
    "iban": "iban|account|bank|transfer",
    "short_card": "card|visa|amex|diners|payment|credit|debit",
}
NEARBY = 40
TOGETHER = 100  # finds that are added to one array, as each addition copies it
REPORTED = 0.7

BASE_KINDS = ["email", "ip", "card", "phone"]
KINDS = [*BASE_KINDS, "iban", "short_card"]
SPAN = "array<struct<kind:string,start:int,end:int,score:double>>"


def _digits(found: Column) -> Column:
    return F.regexp_replace(found, "[^0-9]", "")


def luhn(found: Column) -> Column:
    """Whether the digits of ``found`` end with their Luhn check digit."""
    digits = F.regexp_extract_all(F.reverse(_digits(found)), F.lit("[0-9]"), F.lit(0))

    def value(digit: Column, i: Column) -> Column:
        twice = digit.cast("int") * 2
        return F.when(i % 2 == 0, digit.cast("int")).otherwise(twice - F.when(twice > 9, 9).otherwise(0))

    return F.aggregate(F.transform(digits, value), F.lit(0), lambda total, x: total + x) % 10 == 0


def mod_97(found: Column) -> Column:
    """Whether an account number passes the mod-97 check."""
    plain = F.replace(found, F.lit(" "), F.lit(""))
    turned = F.concat(F.substring(plain, 5, 64), F.substring(plain, 1, 4))
    characters = F.regexp_extract_all(turned, F.lit("[A-Z0-9]"), F.lit(0))

    def add(rest: Column, c: Column) -> Column:
        letter = F.ascii(c) - 55
        return F.when(c.between("0", "9"), rest * 10 + c.cast("int")).otherwise(rest * 100 + letter) % 97

    return F.aggregate(characters, F.lit(0), add) == 1


def _spans(text: Column, kind: str, pattern: str, hint: Column, valid, score: float) -> Column:
    """Valid matches of one kind. The gaps between matches give their places.

    ``hint`` is a cheap test that text without any match mostly fails.
    """
    found = F.arrays_zip(
        F.split(text, pattern, -1).alias("gap"), F.regexp_extract_all(text, F.lit(pattern), F.lit(0)).alias("found")
    )
    nothing = F.array().cast(SPAN)

    def add(so_far: Column, x: Column) -> Column:
        start = so_far["at"] + F.char_length(x["gap"])
        end = start + F.char_length(x["found"])
        near = F.lower(F.right(x["gap"], F.lit(NEARBY))).rlike(CONTEXT[kind])
        span = F.struct(F.lit(kind).alias("kind"), start.alias("start"), end.alias("end"),
                        (F.lit(score) + F.when(near, 0.2).otherwise(0.0)).alias("score"))
        return F.struct(
            F.coalesce(end, start).alias("at"),
            F.when(valid(x["found"]), F.concat(so_far["spans"], F.array(span))).otherwise(so_far["spans"]).alias("spans"),
        )

    def add_some(so_far: Column, some: Column) -> Column:
        start = F.struct(so_far["at"].alias("at"), nothing.alias("spans"))
        return F.aggregate(some, start, add, lambda own: F.struct(own["at"].alias("at"), F.concat(so_far["parts"], F.array(own["spans"])).alias("parts")))

    parts = F.transform(F.sequence(F.lit(0), ((F.size(found) - 1) / TOGETHER).cast("int")), lambda i: F.slice(found, i * TOGETHER + 1, F.lit(TOGETHER)))
    first = F.struct(F.lit(0).alias("at"), F.array().cast(f"array<{SPAN}>").alias("parts"))
    return F.when(hint, F.aggregate(parts, first, add_some, lambda whole: F.flatten(whole["parts"]))).otherwise(nothing)


def find_personal_data(docs: DataFrame, key: str = "doc_id", text: str = "text") -> DataFrame:
    """Spans of personal data in every whole text.

    Returns ``key`` and ``spans``, an array of (kind, start, end, score) by kind,
    then start, in characters, end exclusive. Kinds: ``email``, ``ip`` (parts up
    to 255), ``card`` (16 to 19 digits that pass Luhn) and ``phone`` (a plus sign
    and 8 to 15 digits) are always reported; ``iban`` (its country's
    length, mod-97) and
    ``short_card`` (13 to 15 digits that pass Luhn) only from a score of 0.7,
    which for the latter takes a context word. Long texts are searched whole. A null or empty text has no
    spans; repeated rows stay repeated; other columns are not read.
    """
    rows = docs.select(docs[key].alias(key), F.coalesce(docs[text].cast("string"), F.lit("")).alias("text"))
    text_column = F.col("text")
    by_kind = [
        _spans(text_column, "email", EMAIL, F.contains(text_column, F.lit("@")), lambda x: x.isNotNull(), 0.8),
        _spans(text_column, "ip", IP, text_column.rlike(r"[0-9]\.[0-9]++\.[0-9]++\.[0-9]"), lambda x: x.rlike(IP_BYTES), 0.7),
        _spans(text_column, "card", CARD, text_column.rlike(CARD), luhn, 0.8),
        _spans(text_column, "phone", PHONE, F.contains(text_column, F.lit("+")), lambda x: F.char_length(_digits(x)).between(8, 15), 0.7),
        _spans(text_column, "iban", IBAN, text_column.rlike(IBAN), mod_97, 0.8),
        _spans(text_column, "short_card", SHORT_CARD, text_column.rlike(SHORT_CARD), luhn, 0.5),
    ]
    return rows.select(key, F.filter(F.concat(*by_kind), lambda s: s["score"] >= REPORTED).alias("spans"))
