"""Personal data in texts: patterns propose spans, checksums and nearby words decide.

E-mail and IP addresses, payment cards and international phone numbers are recognised by
their form alone.  Account numbers (IBAN), national phone numbers and identity numbers are
weaker forms: each starts with the weight of its pattern and must reach ``THRESHOLD`` by a
valid checksum or by a word nearby that names it.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tradeledger.llm import spans as sp

# Possessive quantifiers keep the matcher from recursing on long runs, and the look-behinds
# from trying each character of a run anew; neither changes what is found.
LOCAL = r"A-Za-z0-9._%+-"
EMAIL = rf"(?:\G|(?<![{LOCAL}]))[{LOCAL}]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++"
IP = r"(?<![0-9])[0-9]++(?:\.[0-9]++){3}+"
CARD = r"(?<![0-9])(?<![0-9][\x20-])[0-9](?:[\x20-]?[0-9]){13,18}+(?![\x20-]?[0-9])"
PHONE = r"\+[0-9][\x20().0-9-]+[0-9]"

# Each country fixes the length of its account numbers, so that a word or number after one is
# not taken for a part of it.
IBAN_COUNTRIES = {
    15: "NO", 16: "BE", 18: "DK FI FK FO GL NL SD", 19: "MK SI", 20: "AT BA EE KZ LT LU MN XK",
    21: "CH HR LI LV", 22: "BG BH CR DE GB GE IE ME RS VA", 23: "AE GI IL IQ OM SO TL",
    24: "AD CZ ES MD PK RO SA SE SK TN VG", 25: "AO CV GW LY MZ PT ST", 26: "DZ IR IS TR",
    27: "BI CF CG CM DJ FR GA GQ GR IT KM MC MG MR SM TD",
    28: "AL AZ BF BJ BY CI CY DO GT HN HU LB MA ML NE NI PL SN SV TG", 29: "BR EG PS QA UA",
    30: "JO KW MU YE", 31: "MT SC", 32: "LC", 33: "RU"}
IBAN = (r"(?<![A-Za-z0-9])(?=[A-Z]{2}[0-9]{2})(?:" + "|".join(
    rf"(?:{codes.replace(' ', '|')})(?:\x20?[A-Z0-9]){{{length - 2}}}+"
    for length, codes in IBAN_COUNTRIES.items()) + r")(?![A-Za-z0-9])")
NATIONAL = r"(?<![0-9+])\(?0[0-9]{1,4}\)?[\x20/-][0-9](?:[\x20-]?[0-9]){4,9}+(?![0-9])"
IDENTITY = r"(?<![0-9-])[0-9]{3}-[0-9]{2}-[0-9]{4}(?![0-9-])"

BASE_KINDS = ("email", "ip", "card", "phone")
# Words that name the number after them.
PHONE_WORDS = r"\b(phone|tel|telephone|telefon|mobile|call|fax|móvil|teléfono|téléphone)\b"
IDENTITY_WORDS = r"\b(ssn|social security|identity|id number)\b"
NEARBY = 40
THRESHOLD = 0.7


def digits(value: Column) -> Column:
    return F.regexp_replace(value, "[^0-9]", "")


def luhn(number: Column) -> Column:
    """True where the digits pass the Luhn checksum."""
    places = F.transform(F.split(F.reverse(number), ""), lambda d, i: F.when(
        i % 2 == 0, d.cast("int")).otherwise(
        (d.cast("int") * 2) - F.when(d.cast("int") > 4, 9).otherwise(0)))
    return F.aggregate(places, F.lit(0), lambda a, d: a + d) % 10 == 0


def mod97(account: Column) -> Column:
    """True where an account number passes its mod-97 checksum (ISO 13616)."""
    plain = F.replace(account, F.lit(" "), F.lit(""))
    turned = F.concat(F.substring(plain, 5, 60), F.substring(plain, 1, 4))
    return F.aggregate(F.split(turned, ""), F.lit(0), lambda a, c: F.when(
        c.between("0", "9"), (a * 10 + F.ascii(c) - 48) % 97).otherwise(
        (a * 100 + F.ascii(c) - 55) % 97)) == 1


def _raise(found: Column, amount: float, test) -> Column:
    """Adds ``amount`` to the score of the spans that pass ``test``."""
    return F.transform(found, lambda s: s.withField(
        "score", s["score"] + F.when(test(s), amount).otherwise(0.0)))


def personal_spans(text: Column) -> Column:
    """All spans of personal data in a text, ordered by start."""
    email = sp.spans_of(text, EMAIL, "email", 1, possible=F.contains(text, F.lit("@")))
    ip = F.filter(sp.spans_of(text, IP, "ip", 2), lambda s: F.forall(
        F.split(s["value"], r"\."),
        lambda part: F.length(F.regexp_replace(part, "^0+", "")).between(0, 3)
        & (F.coalesce(F.substring(F.concat(F.lit("0"), F.regexp_replace(part, "^0+", "")),
                                  1, 4).cast("int"), F.lit(0)) <= 255)))
    card = F.filter(sp.spans_of(text, CARD, "card", 3), lambda s: luhn(digits(s["value"])))
    phone = F.filter(sp.spans_of(text, PHONE, "phone", 4, possible=F.contains(text, F.lit("+"))),
                     lambda s: F.length(digits(s["value"])).between(10, 15))
    iban = _raise(sp.spans_of(text, IBAN, "iban", 5, 0.4), 0.5, lambda s: mod97(s["value"]))
    national = _raise(sp.spans_of(text, NATIONAL, "national_phone", 6, 0.4), 0.4,
                      lambda s: sp.before(text, s, NEARBY).rlike(PHONE_WORDS))
    identity = _raise(sp.spans_of(text, IDENTITY, "identity", 7, 0.4), 0.4,
                      lambda s: sp.before(text, s, NEARBY).rlike(IDENTITY_WORDS))
    weak = F.filter(F.concat(iban, national, identity), lambda s: s["score"] >= THRESHOLD)
    return sp.ordered(email, ip, card, phone, weak)


def find_personal_data(docs: DataFrame, text: str = "text", out: str = "personal") -> DataFrame:
    """Adds a column of personal-data spans to ``docs``.

    A NULL or empty text has an empty list.  Other columns, repeated rows and row order are
    left as they are; an existing column named ``out`` is replaced.
    """
    return docs.withColumn(out, personal_spans(F.coalesce(F.col(text), F.lit(""))))


def personal_data_report(docs: DataFrame) -> DataFrame:
    """One row per document: counts by kind, a digest of the strong spans, and all spans."""
    found = find_personal_data(docs.select("doc_id", "text")).select("doc_id", "personal")
    base = F.filter("personal", lambda s: s["kind"].isin(*BASE_KINDS))
    return found.select(
        "doc_id", *(sp.count_kind(F.col("personal"), k).alias(f"n_{k}") for k in BASE_KINDS),
        F.sha2(sp.written(base), 256).alias("base_sha256"),
        sp.written(F.col("personal")).alias("spans"))
