"""Personal data in text: patterns propose spans, checksums confirm them, context settles the rest.

Everything runs as Spark SQL expressions inside one scan of the documents.

* Patterns propose spans of each kind.
* Validators (Luhn for cards, mod-97 for IBANs, octet range, digit counts) confirm or drop them.
* Kinds without a strong checksum carry a base score; words near the span (``card``, ``ssn``,
  ``call`` ...) raise it, and only spans that reach the threshold are reported.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from revlens.llm.spans import apart_from, count_kind, describe, find_spans
from revlens.sources.tables import read_table

# Quantifiers are possessive and matches start only at the start of a run (or at \G, the end of
# the previous match). That changes no match but keeps long runs linear and off the Java stack.
# The lookbehind stands after the first character, so it is tried at few places.
EMAIL = r"(?:(?<![A-Za-z0-9._%+-])|\G)[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++"
IP = r"[0-9](?<![0-9][0-9])[0-9]*+\.[0-9]++\.[0-9]++\.[0-9]++"
CARD = r"[0-9](?:[\x20-]?[0-9])++"
PHONE = r"\+[0-9][\x20().0-9-]+[0-9]"
#: Length of an IBAN: the countries that use it.
IBAN_COUNTRIES = {
    15: "NO", 16: "BE", 18: "DK|FI|FK|FO|GL|NL|SD", 19: "MK|SI", 20: "AT|BA|EE|KZ|LT|LU|MN|XK", 21: "CH|HR|LI|LV",
    22: "BG|BH|CR|DE|GB|GE|IE|ME|RS|VA", 23: "AE|GI|IL|IQ|OM|SO|TL", 24: "AD|CZ|ES|MD|PK|RO|SA|SE|SK|TN|VG", 25: "LY|PT|ST",
    26: "IS|TR", 27: "BI|DJ|FR|GR|IT|MC|MR|SM", 28: "AL|AZ|BY|CY|DO|GT|HN|HU|LB|NI|PL|SV", 29: "BR|EG|PS|QA|UA",
    30: "JO|KW|MU|YE", 31: "MT|SC", 32: "LC", 33: "RU",
}
_FIXED = "|".join(rf"(?<=(?:{c})[0-9]{{2}})(?:\x20?[A-Z0-9]){{{n - 4}}}(?![a-z0-9])" for n, c in IBAN_COUNTRIES.items())
_OTHER = rf"(?<!(?:{'|'.join(IBAN_COUNTRIES.values())})[0-9]{{2}})(?:\x20?[A-Z0-9]){{11,30}}(?![A-Za-z0-9])"
IBAN = rf"[A-Z](?<![A-Za-z0-9][A-Z])[A-Z][0-9]{{2}}(?:{_FIXED}|{_OTHER})"
LOCAL_PHONE = r"[(0-9](?<![0-9+.-][(0-9])[0-9]{2,3}\)?[\x20.-][0-9]{3}[\x20.-][0-9]{4}(?![0-9-])"
NATIONAL_ID = r"[0-9](?<![0-9-][0-9])[0-9]{2}-[0-9]{2}-[0-9]{4}(?![0-9-])"

BASE_KINDS = ["email", "ip", "card", "phone"]
THRESHOLD = 0.5
CONTEXT_CHARS = 40
#: Kind: score without context, words that raise it by 0.4 when they stand just before the span.
SCORED = {
    "local_phone": (0.3, "phone|call|tel|mobile|cell|fax|contact"),
    "national_id": (0.2, "ssn|social security|national id|tax id|identity"),
}


def digits(value: Column) -> Column:
    return F.regexp_replace(value, "[^0-9]", "")


def luhn_valid(number: Column) -> Column:
    """True where a string of digits passes the Luhn checksum."""
    back = F.reverse(number)

    def weighted(i: Column) -> Column:
        d = F.substr(back, i, F.lit(1)).cast("int")
        return F.when(i % 2 == 1, d).otherwise(2 * d - F.when(d > 4, 9).otherwise(0))

    total = F.aggregate(F.sequence(F.lit(1), F.length(number)), F.lit(0), lambda acc, i: acc + weighted(i))
    return (F.length(number) > 0) & (total % 10 == 0)


def mod97_valid(iban: Column) -> Column:
    """True where an IBAN (blanks allowed) leaves remainder 1 modulo 97."""
    plain = F.replace(iban, F.lit(" "), F.lit(""))
    turned = F.concat(F.substr(plain, F.lit(5)), F.substr(plain, F.lit(1), F.lit(4)))

    def step(acc: Column, i: Column) -> Column:
        code = F.ascii(F.substr(turned, i, F.lit(1)))
        return F.when(code >= 65, acc * 100 + code - 55).otherwise(acc * 10 + code - 48) % 97

    return F.length(plain).between(15, 34) & (
        F.aggregate(F.sequence(F.lit(1), F.length(turned)), F.lit(0), step) == 1
    )


def octets_valid(ip: Column) -> Column:
    """True where every dotted part is at most 255 (leading zeros allowed)."""
    return F.forall(
        F.split(ip, r"\."),
        lambda p: F.length(F.ltrim(p, F.lit("0"))).between(0, 3) & (F.coalesce(F.ltrim(p, F.lit("0")).try_cast("int"), F.lit(0)) <= 255),
    )


def digit_count(value: Column, low: int, high: int) -> Column:
    return F.length(digits(value)).between(low, high)


def scored_spans(text: Column, pattern: str, kind: str) -> Column:
    """Spans of a weakly defined kind whose score, with context, reaches the threshold."""
    base, words = SCORED[kind]

    def supported(s: Column) -> Column:
        start = F.greatest(s["start"] - CONTEXT_CHARS, F.lit(0))
        before = F.lower(F.substr(text, start + 1, s["start"] - start))
        return F.lit(base) + F.when(F.rlike(before, F.lit(rf"\b({words})\b")), 0.4).otherwise(0.0) >= THRESHOLD

    return F.filter(find_spans(text, pattern, kind, lambda v: F.lit(True)), supported)


def find_personal_data(documents: DataFrame, text: str = "text") -> DataFrame:
    """Add ``base_spans`` and ``spans`` (arrays of kind, start, end, value) to every row.

    ``base_spans`` holds e-mail addresses, IPv4 addresses, card numbers (16 to 19 digits passing
    Luhn) and international phone numbers (8 to 15 digits), grouped by kind in that order.
    ``spans`` appends IBANs, national phone numbers and national identity numbers that do not
    touch a base span. A null or empty text has no spans; rows, their order and all other
    columns are kept. Columns of these two names are replaced.
    """
    body = F.coalesce(F.col(text), F.lit(""))
    found = documents.withColumn(
        "base_spans",
        F.concat(
            find_spans(body, EMAIL, "email", lambda v: F.lit(True), holds="@"),
            find_spans(body, IP, "ip", octets_valid),
            find_spans(body, CARD, "card", lambda v: digit_count(v, 16, 19) & luhn_valid(digits(v))),
            find_spans(body, PHONE, "phone", lambda v: digit_count(v, 8, 15), holds="+"),
        ),
    )
    more = F.concat(
        find_spans(body, IBAN, "iban", mod97_valid),
        scored_spans(body, LOCAL_PHONE, "local_phone"),
        scored_spans(body, NATIONAL_ID, "national_id"),
    )
    return found.withColumn("spans", F.concat("base_spans", apart_from(more, F.col("base_spans"))))


def mask_personal_data(documents: DataFrame, text: str = "text") -> DataFrame:
    """Replace every personal-data span of ``text`` by its kind in brackets, e.g. ``[email]``.

    Spans that overlap are replaced together by the kind of the first. Columns stay as they are;
    a null text stays null.
    """
    # The caller's columns are packed, so that no column of theirs is taken for the spans.
    found = find_personal_data(documents.select(F.struct(*documents.columns).alias("document"), F.col(text).alias("body")), "body")
    ordered = F.sort_array(F.transform("spans", lambda s: F.struct(s["start"], s["end"], s["kind"])))
    body = F.col("body")
    # parts: finished pieces; at: code points of the text already passed
    masked = F.aggregate(
        ordered,
        F.struct(F.array().cast("array<string>").alias("parts"), F.lit(0).alias("at")),
        lambda acc, s: F.when(
            s["start"] >= acc["at"],
            F.struct(
                F.concat(
                    acc["parts"],
                    F.array(F.substr(body, acc["at"] + 1, s["start"] - acc["at"]), F.concat(F.lit("["), s["kind"], F.lit("]"))),
                ).alias("parts"),
                s["end"].alias("at"),
            ),
        ).otherwise(F.struct(acc["parts"].alias("parts"), F.greatest(acc["at"], s["end"]).alias("at"))),
        lambda acc: F.concat(F.array_join(acc["parts"], ""), F.substr(body, acc["at"] + 1)),
    )
    clean = F.when(F.size("spans") > 0, masked).otherwise(body)
    return found.select(*[clean.alias(c) if c == text else F.col("document").getField(c).alias(c) for c in documents.columns])


def personal_data_report(spark: SparkSession, root: str) -> DataFrame:
    """Per document: how many personal-data spans of each kind it holds, and where they are."""
    found = find_personal_data(read_table(spark, root, "documents", ["doc_id", "text"]))
    counts = [count_kind(F.col("base_spans"), k).alias(f"n_{k}") for k in BASE_KINDS]
    return found.select(
        "doc_id", *counts, F.sha2(describe(F.col("base_spans")), 256).alias("base_sha256"), describe(F.col("spans")).alias("spans")
    )
