"""Finds personal data in texts with patterns, checksums and context words.

Patterns propose spans, validators confirm them (the Luhn sum for cards, mod-97
for bank accounts, value ranges for addresses), and words near a span adjust its
score; a span that scores too low is dropped.  All of it runs inside the row, without a shuffle.  Offsets count code
points.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from velostat.llm.texts import packed, unpacked

# Each pattern may only start where its first run of characters starts, or where
# the last match ended; a long run is then read once, not once per character.
EMAIL = r"(?:\G|(?<![A-Za-z0-9._%+-]))[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++"
IP = r"(?<![0-9])[0-9]++\.[0-9]++\.[0-9]++\.[0-9]++"
CARD = r"[0-9](?:[\x20-]?[0-9])++"
PHONE = r"\+[0-9][\x20().0-9-]+[0-9]"
IBAN = r"(?<![A-Za-z0-9])[A-Z]{2}[0-9]{2}(?:\x20?[A-Z0-9]{4}){2,7}(?:\x20?[A-Z0-9]{1,3})?(?![A-Za-z0-9])"
KEY = r"(?<![A-Za-z0-9])A[KS]IA[0-9A-Z]{16}(?![A-Za-z0-9])"
SECRET = r"(?<![A-Za-z0-9+/_-])(?=[A-Za-z+/_-]*+[0-9])[A-Za-z0-9+/_-]{12,}+"

IP_VALUES = r"^(?:0*(?:25[0-5]|2[0-4][0-9]|1?[0-9]?[0-9])(?:\.|$)){4}$"

# Words that make a kind more likely when they stand within CONTEXT characters before a span.
CONTEXT = 40
CONTEXT_WORDS = {
    "email": r"(?i)\b(?:e-?mail|contact|write to|correo|courriel)\b",
    "ip": r"(?i)\b(?:ip|host|server|address|login)\b",
    "card": r"(?i)\b(?:card|visa|credit|payment|tarjeta|carte|karte)\b",
    "phone": r"(?i)\b(?:phone|tel|call|mobile|fax|tel[ée]fono|telefon)\b",
    "iban": r"(?i)\b(?:iban|account|bank|konto|cuenta|compte)\b",
    "key": r"(?i)\b(?:aws|access|key)\b",
    "secret": r"(?i)\b(?:token|secret|password|passwd|pwd|api[ _-]?key|passwort|contraseña|mot de passe)\b",
}
# Score of a validated span without and with such a word.  A secret looks like any other code, so only the words tell.
SCORES = {"email": (0.9, 1.0), "ip": (0.6, 0.9), "card": (0.8, 1.0), "phone": (0.7, 0.95), "iban": (0.9, 1.0), "key": (0.9, 1.0), "secret": (0.3, 0.9)}
KINDS = list(SCORES)


def digits(match: Column) -> Column:
    return F.regexp_replace(match, "[^0-9]+", "")


def is_ip(match: Column) -> Column:
    """Four parts of at most 255, leading zeros allowed."""
    return match.rlike(IP_VALUES)


def is_card(match: Column) -> Column:
    """12 to 19 digits with a right Luhn sum."""
    number = digits(match)
    return F.length(number).between(12, 19) & F.call_function("luhn_check", number)


def is_phone(match: Column) -> Column:
    """9 to 15 digits."""
    return F.length(digits(match)).between(9, 15)


def is_iban(match: Column) -> Column:
    """The account number, letters as 10 to 35 and its first four characters last, leaves 1 when divided by 97."""
    bare = F.regexp_replace(match, " ", "")
    turned = F.concat(F.substr(bare, F.lit(5)), F.substring(bare, 1, 4))
    rest = F.aggregate(
        F.transform(F.split(turned, ""), lambda c: F.conv(c, 36, 10).cast("int")),
        F.lit(0),
        lambda total, v: (total * F.when(v > 9, 100).otherwise(10) + v) % 97,
    )
    return F.length(bare).between(15, 34) & (rest == 1)


def is_secret(match: Column) -> Column:
    """Letters mixed with several digits."""
    return match.rlike("[A-Za-z]") & match.rlike("[0-9].*[0-9].*[0-9]")


PROPOSALS = [
    ("email", EMAIL, lambda t: F.contains(t, F.lit("@")), lambda m: F.lit(True)),
    ("ip", IP, lambda t: t.rlike(r"[0-9]\.[0-9]"), is_ip),
    ("card", CARD, lambda t: t.rlike(r"[0-9](?:[\x20-]?[0-9]){11}"), is_card),
    ("phone", PHONE, lambda t: t.rlike(r"\+[0-9]"), is_phone),
    ("iban", IBAN, lambda t: t.rlike(r"[A-Z]{2}[0-9]{2}\x20?[A-Z0-9]{4}"), is_iban),
    ("key", KEY, lambda t: t.rlike("A[KS]IA[0-9A-Z]{16}"), lambda m: F.lit(True)),
    ("secret", SECRET, lambda t: t.rlike(CONTEXT_WORDS["secret"]), is_secret),
]
SPAN = "array<struct<kind:string,start:int,end:int,score:double>>"


def matches(text: Column, pattern: str) -> Column:
    """The pattern's matches in order, each with the text between it and the match before."""
    return F.arrays_zip(
        F.split(text, pattern, -1).alias("gap"), F.regexp_extract_all(text, F.lit(pattern), F.lit(0)).alias("match")
    )


def located(pairs: Column, text: Column, kind: str, valid) -> Column:
    """The valid matches as spans with their score; every match moves the offset."""
    empty = F.array().cast(SPAN)
    plain, near = SCORES[kind]

    def step(state: Column, pair: Column) -> Column:
        start = state["at"] + F.length(pair["gap"])
        end = start + F.length(pair["match"])
        before = F.substr(text, F.greatest(start - CONTEXT + 1, F.lit(1)), F.least(start, F.lit(CONTEXT)))
        score = F.when(before.rlike(CONTEXT_WORDS[kind]), near).otherwise(plain)
        span = F.struct(F.lit(kind).alias("kind"), start.alias("start"), end.alias("end"), score.alias("score"))
        spans = F.when(valid(pair["match"]), F.concat(state["spans"], F.array(span))).otherwise(state["spans"])
        return F.struct(end.alias("at"), spans.cast(SPAN).alias("spans"))

    found = F.filter(pairs, lambda p: p["match"].isNotNull())
    start = F.struct(F.lit(0).alias("at"), empty.alias("spans"))
    return F.aggregate(found, start, step, lambda state: state["spans"])


def find_personal_data(docs: DataFrame, text_col: str = "text", min_score: float = 0.5) -> DataFrame:
    """All rows and columns of ``docs`` with ``personal_data``: kind, start, end (exclusive) and score of each span.

    Spans are sorted by start, then by kind in the order of ``KINDS``.  Spans of
    different kinds may overlap.  A null or empty text has none.
    """
    given = packed(docs, text=F.coalesce(F.col(text_col), F.lit("")))
    text = F.col("text")
    for kind, pattern, possible, _ in PROPOSALS:
        given = given.withColumn(f"proposed_{kind}", F.when(possible(text), matches(text, pattern)))
    for kind, _, _, valid in PROPOSALS:
        spans = located(F.col(f"proposed_{kind}"), text, kind, valid)
        given = given.withColumn(f"found_{kind}", F.coalesce(spans, F.array().cast(SPAN)))
    every = F.flatten(F.array(*[F.col(f"found_{kind}") for kind in KINDS]))
    order = F.array(*[F.lit(kind) for kind in KINDS])
    ranked = F.array_sort(
        F.transform(
            F.filter(every, lambda s: s["score"] >= min_score),
            lambda s: F.struct(s["start"].alias("start"), F.array_position(order, s["kind"]).alias("kind"), s.alias("span")),
        )
    )
    return unpacked(given, docs.columns, {"personal_data": F.transform(ranked, lambda r: r["span"])})
