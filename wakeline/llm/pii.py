"""Personal data in texts, found and checked with SQL functions alone.

Regular expressions propose spans, validators (number ranges, Luhn, mod-97)
confirm them, and words just before a span raise its score. E-mail and IP
addresses, cards and international phone numbers count once confirmed; account
numbers, national phone numbers and social-security numbers also need a score of
``MIN_SCORE``.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from wakeline.llm.sqltext import let

MIN_SCORE = 0.5
CONTEXT_CHARS = 40
CONTEXT_BONUS = 0.3
#: Matches whose places are added up in one go; keeps the work on texts with very many matches in bounds.
_BLOCK = 500


@dataclass(frozen=True)
class Kind:
    """A kind of personal data. ``basic`` kinds need no score; ``context`` are words that suggest the kind."""

    name: str
    pattern: str
    score: float
    context: str
    basic: bool = False


#: Characters of an account number (IBAN) by country. A fixed length keeps words and numbers after it out of the match.
_IBAN_COUNTRIES = {
    15: "NO", 16: "BE", 18: "DK FI FK FO GL NL SD", 19: "MK SI", 20: "AT BA EE KZ LT LU MN XK", 21: "CH HR LI LV",
    22: "BG BH CR DE GB GE IE ME RS VA", 23: "AE GI IL IQ OM SO TL", 24: "AD CZ ES MD PK RO SA SE SK TN VG",
    25: "AO CV GW LY MZ PT ST", 26: "DZ IR IS TR", 27: "BI CF CG CM DJ FR GA GQ GR IT KM MC MG MR SM TD",
    28: "AL AZ BF BJ BY CI CY DO GT HN HU LB MA ML NE NI PL SN SV TG", 29: "BR EG PS QA UA", 30: "JO KW MU YE", 31: "MT SC", 32: "LC", 33: "RU",
}
_IBAN = "|".join(rf"(?:{'|'.join(codes.split())})[0-9]{{2}}(?:\x20?[A-Z0-9]){{{size - 4}}}" for size, codes in _IBAN_COUNTRIES.items())

# A pattern starts where the last match ended or a run of its first characters begins, so that long runs are
# read once; possessive quantifiers keep the matcher from backtracking.
_MAIL = "[A-Za-z0-9._%+-]"
KINDS = [
    Kind("email", rf"(?:\G|(?<!{_MAIL})){_MAIL}++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++", 0.7, "mail|contact|write", True),
    Kind("ip", r"(?<![0-9])[0-9]++\.[0-9]++\.[0-9]++\.[0-9]++", 0.6, "ip|address|server|host", True),
    Kind("card", r"[0-9](?:[\x20-]?[0-9])++", 0.6, "card|visa|credit|payment", True),
    Kind("phone", r"\+[0-9][\x20().0-9-]+[0-9]", 0.6, "phone|tel|call|mobile|fax", True),
    Kind("iban", rf"(?=[A-Z]{{2}}[0-9]{{2}})(?<![A-Za-z0-9])(?:{_IBAN})(?![A-Za-z0-9])", 0.6, "iban|account|bank|konto"),
    Kind("national_phone", r"(?<![0-9A-Za-z.+-])\(?0?[0-9]{2,4}\)?[\x20/-][0-9]{3,4}[\x20-]?[0-9]{3,4}(?![0-9A-Za-z-])", 0.2, "phone|tel|call|mobile|fax"),
    Kind("ssn", r"(?<![0-9-])(?!000|666|9)[0-9]{3}-(?!00)[0-9]{2}-(?!0000)[0-9]{4}(?![0-9-])", 0.2, "ssn|social|security"),
]
_RANK = {kind.name: rank for rank, kind in enumerate(KINDS)}
_FOUND = "array<struct<start: int, end: int, match: string>>"


def matches(text: Column, pattern: str) -> Column:
    """All matches from left to right as (start, end, match), in characters.

    A start is the length of all gaps and matches before it. These are added up
    block by block.
    """
    def placed(steps: Column) -> Column:
        def block(first: Column) -> Column:
            start = F.aggregate(F.slice(steps, 1, first), F.lit(0), lambda at, s: at + s["gap"] + F.length(s["match"]))
            added = F.aggregate(
                F.slice(steps, first + 1, F.lit(_BLOCK)),
                F.struct(start.alias("at"), F.array().cast(_FOUND).alias("found")),
                lambda done, s: F.struct(
                    (done["at"] + s["gap"] + F.length(s["match"])).alias("at"),
                    F.concat(done["found"], F.array(F.struct(
                        (done["at"] + s["gap"]).alias("start"), (done["at"] + s["gap"] + F.length(s["match"])).alias("end"), s["match"].alias("match"),
                    ))).alias("found"),
                ),
            )
            return added["found"]

        return F.flatten(F.transform(F.sequence(F.lit(0), F.size(steps) - 1, F.lit(_BLOCK)), block))

    def located(found: Column) -> Column:
        gaps = F.transform(F.split(text, pattern), F.length)
        steps = F.zip_with(found, gaps, lambda match, gap: F.struct(gap.alias("gap"), match.alias("match")))
        return F.when(F.size(found) > 0, let(F.filter(steps, lambda s: s["match"].isNotNull()), placed)).otherwise(F.array().cast(_FOUND))

    return let(F.regexp_extract_all(text, F.lit(pattern), F.lit(0)), located)


def passes_luhn(digits: Column) -> Column:
    """Whether the Luhn checksum of a string of digits is right."""
    def value(i: Column) -> Column:
        digit = F.substring(F.reverse(digits), i + 1, F.lit(1)).cast("int")
        return F.when(i % 2 == 0, digit).otherwise(2 * digit - F.when(digit > 4, 9).otherwise(0))

    total = F.aggregate(F.sequence(F.lit(0), F.length(digits) - 1), F.lit(0), lambda sum_, i: sum_ + value(i))
    return total % 10 == 0


def passes_mod97(account: Column) -> Column:
    """Whether an account number (IBAN, without spaces) leaves 1 modulo 97."""
    moved = F.concat(F.substring(account, 5, 100), F.substring(account, 1, 4))

    def step(rest: Column, i: Column) -> Column:
        code = F.ascii(F.substring(moved, i, F.lit(1)))
        return F.when(code < 65, (rest * 10 + code - 48) % 97).otherwise((rest * 100 + code - 55) % 97)

    return F.aggregate(F.sequence(F.lit(1), F.length(moved)), F.lit(0), step) == 1


def _confirmed(kind: str, match: Column) -> Column:
    digits = F.regexp_replace(match, "[^0-9]", "")
    if kind == "ip":
        return match.rlike(r"^(?:0*+(?:25[0-5]|2[0-4][0-9]|1[0-9][0-9]|[0-9]{1,2}|(?<=0))(?:\.|$)){4}$")
    if kind == "card":
        return F.when(F.length(digits).between(14, 19), passes_luhn(digits)).otherwise(False)
    if kind == "phone":
        return F.length(digits).between(10, 15)
    if kind == "iban":
        return passes_mod97(F.regexp_replace(match, " ", ""))
    return F.lit(True)


def _spans_of(text: Column, kind: Kind) -> Column:
    def scored(m: Column) -> Column:
        before = F.substring(text, F.greatest(m["start"] + 1 - CONTEXT_CHARS, F.lit(1)), F.least(m["start"], F.lit(CONTEXT_CHARS)))
        bonus = F.when(before.rlike(rf"(?i)\b(?:{kind.context})"), CONTEXT_BONUS).otherwise(0.0)
        return F.struct(
            m["start"].alias("start"), F.lit(_RANK[kind.name]).alias("rank"), m["end"].alias("end"), F.lit(kind.name).alias("kind"),
            (F.lit(kind.score) + bonus).alias("score"),
        )

    found = F.transform(F.filter(matches(text, kind.pattern), lambda m: _confirmed(kind.name, m["match"])), scored)
    return found if kind.basic else F.filter(found, lambda s: s["score"] >= MIN_SCORE)


def personal_data(text: str | Column) -> Column:
    """All personal data of a text as (start, rank, end, kind, score), by start, then in the order of ``KINDS``.

    Places are in characters, the end excluded. A null or empty text has none.
    A span of a kind that needs a score is left out where it overlaps one that
    doesn't.
    """
    text = F.coalesce(F.col(text) if isinstance(text, str) else text, F.lit(""))

    def spans(text: Column) -> Column:
        basic = F.concat(*(_spans_of(text, k) for k in KINDS if k.basic))
        more = F.concat(*(_spans_of(text, k) for k in KINDS if not k.basic))
        clear = lambda spans, s: ~F.exists(spans, lambda b: (b["start"] < s["end"]) & (s["start"] < b["end"]))
        return F.sort_array(let(basic, lambda b: F.concat(b, F.filter(more, lambda s: clear(b, s)))))

    return let(text, spans)


def is_basic(span: Column) -> Column:
    return span["kind"].isin([k.name for k in KINDS if k.basic])


def listed(spans: Column) -> Column:
    """Spans written as kind:start:end, comma-joined."""
    return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")


def masked(text: Column, spans: Column) -> Column:
    """The text with every span replaced by its kind in brackets; of overlapping spans the first names the place."""
    def step(done: Column, s: Column) -> Column:
        shown = F.array(F.substring(text, done["at"] + 1, s["start"] - done["at"]), F.concat(F.lit("["), F.upper(s["kind"]), F.lit("]")))
        return F.struct(
            F.greatest(done["at"], s["end"]).alias("at"),
            F.when(s["start"] >= done["at"], F.concat(done["parts"], shown)).otherwise(done["parts"]).alias("parts"),
        )

    start = F.struct(F.lit(0).alias("at"), F.array().cast("array<string>").alias("parts"))
    rest = lambda done: F.array_join(F.concat(done["parts"], F.array(F.substring(text, done["at"] + 1, F.length(text)))), "")
    return F.when(F.size(spans) > 0, F.aggregate(spans, start, step, rest)).otherwise(text)


def mask_personal_data(docs: DataFrame) -> DataFrame:
    """Documents with the personal data of ``text`` masked; ``n_chars``, where there is one, follows the new text.

    A null text stays null. All rows and columns are kept.
    """
    spanned = docs.select(F.struct("*").alias("doc"), personal_data("text").alias("spans"))
    text = masked(F.col("doc.text"), F.col("spans"))
    out = []
    for name in docs.columns:
        if name == "text":
            out.append(text.alias(name))
        elif name == "n_chars":
            out.append(F.when(F.size("spans") > 0, F.length(text)).otherwise(F.col("doc.n_chars")).cast(docs.schema[name].dataType).alias(name))
        else:
            out.append(F.col(f"doc.`{name}`").alias(name))
    return spanned.select(out)
