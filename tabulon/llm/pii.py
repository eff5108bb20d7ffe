"""Personal data in free text, found with Spark's own functions only.

Regular expressions propose spans, checksums confirm them (Luhn for payment
cards, mod-97 for bank accounts), and context words near a span adjust its
score. The patterns use possessive repetition and start only where a run of
characters starts, so a long run costs one pass and no recursion.
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass, field

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Marks the borders of matches. It is no part of any pattern, and a NUL in the
# text is replaced by another control character of the same length first.
MARK = "\u0000"
CONTEXT_CHARS = 40
# Positions are added up for this many pieces of a text at a time: every step of a fold copies what it has so far.
PIECES = 128
LOCAL_PART = "[A-Za-z0-9._%+-]"
BYTE = "0*(?:25[0-5]|2[0-4][0-9]|1[0-9][0-9]|[1-9]?[0-9])"

# Length of an international bank account number, and the countries that use it.
ACCOUNT_LENGTHS = {
    15: "NO", 16: "BE", 18: "DK FI FK FO GL NL SD", 19: "MK SI", 20: "AT BA EE KZ LT LU MN XK", 21: "CH HR LI LV",
    22: "BG BH CR DE GB GE IE ME RS VA", 23: "AE GI IL IQ OM SO TL", 24: "AD CZ ES MD PK RO SA SE SK TN VG",
    25: "AO CV GW LY MZ PT ST", 26: "DZ IR IS TR", 27: "BI CF CG CM DJ FR GA GQ GR IT KM MC MG MR SM TD",
    28: "AL AZ BF BJ BY CI CY DO GT HN HU LB MA ML NE NI PL SN SV TG", 29: "BR EG PS QA UA", 30: "JO KW MU YE",
    31: "MT SC", 32: "LC", 33: "RU",
}
# The country tells where an account ends, whatever word or number follows.
ACCOUNT = "|".join(
    f"(?:{countries.replace(' ', '|')})[0-9]{{2}}(?: ?[A-Z0-9]){{{length - 4}}}"
    for length, countries in ACCOUNT_LENGTHS.items()
)


def _digits(value: Column) -> Column:
    return F.regexp_replace(value, "[^0-9]", "")


def _valid_card(value: Column) -> Column:
    digits = _digits(value)
    return F.length(digits).between(14, 19) & F.call_function("luhn_check", digits)


def _valid_phone(value: Column) -> Column:
    return F.length(_digits(value)).between(10, 15)


def mod97(value: Column) -> Column:
    """Remainder of an international bank account number; 1 for a valid one."""
    compact = F.replace(value, F.lit(" "), F.lit(""))
    turned = F.concat(F.substring(compact, 5, 64), F.substring(compact, 1, 4))

    def step(acc: Column, char: Column) -> Column:
        code = F.ascii(char)
        return F.when(code < 65, (acc * 10 + code - 48) % 97).otherwise((acc * 100 + code - 55) % 97)

    return F.aggregate(F.split(turned, ""), F.lit(0), step)


@dataclass(frozen=True)
class Kind:
    """One kind of personal data.

    ``always``: every valid match is reported, whatever its score. ``prior`` is
    the score of a valid match; a context word nearby adds ``CONTEXT_GAIN``.
    ``needs``: a text without this substring has no match (skips the pattern).
    """

    name: str
    pattern: str
    valid: Callable[[Column], Column]
    prior: float
    words: tuple[str, ...] = field(default=())
    always: bool = False
    needs: str = ""


CONTEXT_GAIN = 0.3
THRESHOLD = 0.6

KINDS = (
    Kind(
        "email",
        rf"(?:\G|(?<!{LOCAL_PART})){LOCAL_PART}++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++",
        lambda v: F.lit(True), 0.7, ("mail", "contact", "write", "address"), True, "@",
    ),
    Kind(
        "ip",
        r"(?<![0-9])[0-9]++\.[0-9]++\.[0-9]++\.[0-9]++",
        lambda v: v.rlike(rf"^{BYTE}(?:\.{BYTE}){{3}}$"), 0.6, ("ip", "host", "server", "client"), True, ".",
    ),
    Kind(
        "card",
        r"(?<![0-9])(?<![0-9][ -])[0-9](?:[ -]?[0-9]){13,}+",
        _valid_card, 0.7, ("card", "visa", "credit", "payment"), True,
    ),
    Kind(
        "phone",
        r"\+[0-9][ ().0-9-]+[0-9]",
        _valid_phone, 0.6, ("phone", "call", "tel", "mobile", "fax"), True, "+",
    ),
    Kind(
        "iban",
        rf"(?<![A-Za-z0-9])(?=[A-Z]{{2}}[0-9]{{2}})(?:{ACCOUNT})(?![A-Za-z0-9])",
        lambda v: mod97(v) == 1, 0.9, ("iban", "account", "bank"),
    ),
    Kind(
        "ssn",
        r"(?<![0-9-])(?!000|666|9)[0-9]{3}-(?!00)[0-9]{2}-(?!0000)[0-9]{4}(?![0-9-])",
        lambda v: F.lit(True), 0.4, ("ssn", "social security", "tax id"), False, "-",
    ),
)


def after(starts: Column, pieces: Column, i: Column) -> Column:
    """Where the piece after piece i starts, given the starts up to piece i."""
    return F.element_at(starts, -1) + F.length(F.get(pieces, i))


def _matches(text: Column, kind: Kind, rank: int) -> Column:
    """All valid matches of one kind, as an array of findings in text order.

    The text is split at its matches: odd pieces are matches, even ones lie
    between them, and running lengths give the code-point positions.
    """
    pieces = F.split(F.regexp_replace(text, kind.pattern, f"{MARK}$0{MARK}"), MARK)
    if kind.needs:
        pieces = F.when(F.contains(text, F.lit(kind.needs)), pieces).otherwise(F.array(text))

    def finding(piece: Column, start: Column, around: Column) -> Column:
        near = F.lower(around)
        hit = F.lit(False)
        for word in kind.words:
            hit = hit | F.contains(near, F.lit(word))
        score = F.lit(kind.prior) + F.when(hit, CONTEXT_GAIN).otherwise(0.0)
        return F.struct(
            start.alias("start"),
            F.lit(rank).alias("rank"),
            (start + F.length(piece)).alias("end"),
            F.lit(kind.name).alias("kind"),
            piece.alias("value"),
            F.least(score, F.lit(1.0)).alias("score"),
        )

    def found(p: Column) -> Column:
        def block(begin: Column, number: Column) -> Column:
            first = number * PIECES
            places = F.sequence(first, F.least(first + PIECES, F.size(p)) - 1)
            starts = F.aggregate(places, F.array(begin), lambda acc, i: F.concat(acc, F.array(after(acc, p, i))))
            matches = F.filter(places, lambda i: (i % 2 == 1) & kind.valid(F.get(p, i)))

            def at(starts: Column) -> Column:
                return F.transform(matches, lambda i: finding(F.get(p, i), F.get(starts, i - first), F.concat_ws(
                    " ", F.right(F.get(p, i - 1), F.lit(CONTEXT_CHARS)), F.left(F.get(p, i + 1), F.lit(CONTEXT_CHARS)))))

            return F.flatten(F.transform(F.array(starts), at))

        def end(acc: Column, first: Column) -> Column:
            places = F.sequence(first, F.least(first + PIECES, F.size(p)) - 1)
            length = F.aggregate(places, F.lit(0), lambda total, i: total + F.length(F.get(p, i)))
            return F.concat(acc, F.array(F.element_at(acc, -1) + length))

        ends = F.aggregate(F.sequence(F.lit(0), F.size(p) - 1, F.lit(PIECES)), F.array(F.lit(0)), end)
        # Where each block begins: the end of the text begins none.
        begins = F.transform(F.array(ends), lambda e: F.slice(e, 1, F.size(e) - 1))
        return F.flatten(F.transform(F.flatten(begins), block))

    # The one-element array binds the pieces to a name, so they are split once. A single piece holds no match.
    spans = F.flatten(F.transform(F.filter(F.array(pieces), lambda p: F.size(p) > 1), found))
    return spans if kind.always else F.filter(spans, lambda s: s["score"] >= THRESHOLD)


def find_personal_data(
    docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", kinds: tuple[Kind, ...] = KINDS
) -> DataFrame:
    """One row per document: its id and ``findings``, sorted by start and kind.

    A finding has start, end (code points, end exclusive), kind, value, score
    and ``rank``, the kind's place in ``kinds``. NULL and empty texts have no
    findings; repeated rows give repeated results; an empty table gives none.
    """
    text = F.replace(F.coalesce(F.col(f"`{text_col}`"), F.lit("")), F.lit(MARK), F.lit("\u0001"))
    clean = docs.select(F.col(f"`{id_col}`").alias("_id"), text.alias("_text"))
    by_kind = clean.select("_id", *[_matches(F.col("_text"), k, i).alias(k.name) for i, k in enumerate(kinds)])
    return by_kind.select(
        F.col("_id").alias(id_col),
        F.array_sort(F.flatten(F.array(*[F.col(k.name) for k in kinds]))).alias("findings"),
    )


def span_text(findings: Column) -> Column:
    """Findings as ``kind:start:end``, comma-joined."""
    return F.array_join(
        F.transform(findings, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ","
    )
