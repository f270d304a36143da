"""Personal data in texts: patterns propose spans, checks confirm them, context decides.

Four kinds are taken on their pattern and checksum alone: ``email``, ``ip``,
``card`` (Luhn) and ``phone``.  Two more need evidence: ``iban`` (mod 97) and
``id_number`` start from a score that their check gives, and words nearby raise
it; a span counts from MIN_SCORE on.

Everything is built from Spark's own expressions over one row at a time.  A
span is ``kind:start:end`` in code points, with an exclusive end.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

MIN_SCORE = 0.5
CONTEXT_CHARS = 40
PART = 256
_SPANS = "array<struct<start:int,kind:int,end:int>>"


def _from_run(characters: str, rest: str) -> str:
    """A pattern of ``characters`` followed by ``rest``.

    It is tried only where a run of the characters begins or the last match
    ended.  That finds the same matches as trying everywhere, in linear time on
    runs of any length.
    """
    return rf"(?:(?<![{characters}])|\G)[{characters}]++{rest}"


#: Country codes of IBANs by the length that each country prescribes.
_IBAN_COUNTRIES = {
    15: "NO", 16: "BE", 18: "DK|FI|FK|FO|GL|NL|SD", 19: "MK|SI", 20: "AT|BA|EE|KZ|LT|LU|MN|XK",
    21: "CH|HR|LI|LV", 22: "BG|BH|CR|DE|GB|GE|IE|ME|RS|VA", 23: "AE|GI|IL|IQ|OM|SO|TL",
    24: "AD|CZ|ES|MD|PK|RO|SA|SE|SK|TN|VG", 25: "LY|PT|ST", 26: "IS|TR", 27: "BI|DJ|FR|GR|IT|MC|SM",
    28: "AL|AZ|BY|CY|DO|GT|HU|LB|NI|PL|SV", 29: "BR|EG|PS|QA|UA", 30: "JO|KW|MU|YE", 31: "MT|SC", 32: "LC",
    33: "RU"}


def _iban_pattern() -> str:
    """IBANs in groups of four, as long as their country says, so that a word behind one isn't taken for its end.

    Other country codes may have any length.
    """
    known = [rf"(?:{codes})[0-9]{{2}}(?:\x20?[A-Z0-9]{{4}}){{{n // 4 - 1}}}"
             + (rf"\x20?[A-Z0-9]{{{n % 4}}}" if n % 4 else "")
             for n, codes in _IBAN_COUNTRIES.items()]
    other = (rf"(?!{'|'.join(_IBAN_COUNTRIES.values())})[A-Z]{{2}}[0-9]{{2}}"
             r"(?:\x20?[A-Z0-9]{4}){2,7}(?:\x20?[A-Z0-9]{1,3})?")
    return rf"\b(?:{'|'.join([*known, other])})\b"


_BYTE = "0*(?:25[0-5]|2[0-4][0-9]|[01]?[0-9]?[0-9])"
_DIGITS = r"[^0-9]+"


def _luhn(digits: Column) -> Column:
    """Whether a string of digits passes the Luhn check."""
    backwards = F.split(F.reverse(digits), "")
    values = F.transform(backwards, lambda d, i: F.when(i % 2 == 0, d.cast("int")).otherwise(
        (d.cast("int") * 2) % 10 + F.floor(d.cast("int") / 5).cast("int")))
    return F.aggregate(values, F.lit(0), lambda n, d: n + d) % 10 == 0


def _is_card(match: Column) -> Column:
    digits = F.regexp_replace(match, _DIGITS, "")
    return F.when(F.length(digits).between(12, 19), _luhn(digits)).otherwise(F.lit(False))


def _is_phone(match: Column) -> Column:
    return F.length(F.regexp_replace(match, _DIGITS, "")).between(9, 15)


def _is_iban(match: Column) -> Column:
    """Whether letters and digits, rearranged as numbers, leave 1 on division by 97."""
    code = F.regexp_replace(match, " ", "")
    moved = F.split(F.concat(F.substr(code, F.lit(5)), F.substr(code, F.lit(1), F.lit(4))), "")
    left = F.aggregate(moved, F.lit(0), lambda n, c: F.when(
        c.between("0", "9"), (n * 10 + F.ascii(c) - 48) % 97).otherwise((n * 100 + F.ascii(c) - 55) % 97))
    return left == 1


@dataclass(frozen=True)
class Kind:
    """What one kind of personal data looks like.

    ``hint`` is a cheap pattern that every text with a match contains, ``check``
    confirms a match, ``score`` is what a confirmed match is worth by itself,
    and ``context`` lists words that add 0.4 when one stands nearby.
    """

    name: str
    pattern: str
    hint: str
    check: object = None
    score: float = 1.0
    context: str = ""


KINDS = (
    Kind("email", _from_run("A-Za-z0-9._%+-", r"@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++"), "@"),
    Kind("ip", _from_run("0-9", r"\.[0-9]++\.[0-9]++\.[0-9]++"), r"[0-9]\.[0-9]",
         lambda m: m.rlike(rf"^{_BYTE}(?:\.{_BYTE}){{3}}$")),
    Kind("card", r"[0-9](?:[\x20-]?[0-9])++", r"[0-9](?:[\x20-]?[0-9]){11}", _is_card),
    Kind("phone", r"\+[0-9][\x20().0-9-]+[0-9]", r"\+[0-9]", _is_phone),
    Kind("iban", _iban_pattern(), r"[A-Z]{2}[0-9]{2}", _is_iban, 0.8,
         "iban|account|konto|compte|cuenta"),
    Kind("id_number", r"\b[0-9]{3}-[0-9]{2}-[0-9]{4}\b", r"[0-9]-[0-9]{2}-[0-9]", None, 0.2,
         "ssn|social security|passport|identity|ausweis"),
)
BASE_KINDS = ("email", "ip", "card", "phone")


def _running(values: Column, merge) -> Column:
    """0, then ``merge`` of the first value, the first two, and so on.

    Long arrays are merged in parts, so the work stays near linear.  ``values``
    should be a plain column, as it is read once for every part.
    """
    def within(part: Column) -> Column:
        return F.aggregate(part, F.array(F.lit(0)), lambda s, v: F.concat(
            s, F.array(merge(F.element_at(s, -1), v))))

    parts = F.transform(F.sequence(F.lit(1), F.greatest(F.size(values), F.lit(1)), F.lit(PART)),
                        lambda i: F.slice(values, i, PART))
    before = within(F.transform(parts, lambda part: F.aggregate(part, F.lit(0), merge)))
    rest = F.flatten(F.zip_with(parts, F.slice(before, 1, F.size(parts)), lambda part, low: F.transform(
        F.slice(within(part), 2, PART), lambda x: merge(low, x))))
    return F.concat(F.array(F.lit(0)), rest)


def _spans_of(number: int, kind: Kind, text: Column, matches: Column, ends: Column) -> Column:
    """All confirmed spans of one kind, in order, from its matches and where they end."""
    def counts(x: Column) -> Column:
        ok = kind.check(x["m"]) if kind.check else F.lit(True)
        if kind.score < 1:
            start = x["end"] - F.length(x["m"])
            low = F.greatest(start - CONTEXT_CHARS, F.lit(0))
            near = F.substr(text, low + 1, x["end"] - low + CONTEXT_CHARS)
            bonus = F.when(near.rlike(rf"(?i)\b(?:{kind.context})\b"), 0.4).otherwise(0.0)
            ok = ok & (F.lit(kind.score) + bonus >= MIN_SCORE)
        return ok

    pairs = F.zip_with(matches, ends, lambda m, end: F.struct(m.alias("m"), end.alias("end")))
    spans = F.transform(F.filter(pairs, counts), lambda x: F.struct(
        (x["end"] - F.length(x["m"])).alias("start"), F.lit(number).alias("kind"), x["end"].alias("end")))
    return F.coalesce(spans.cast(_SPANS), F.array().cast(_SPANS))


def with_spans(docs: DataFrame, text_col: str = "text", into: str = "personal_data") -> DataFrame:
    """Add all spans as an array of structs (start, kind, end), by start and then by kind.

    The places of the matches follow from their lengths and from those of the
    stretches between them.
    """
    text, kept = F.col(text_col), [F.col(f"`{c}`") for c in docs.columns]
    names = [(f"{into} matches {i}", f"{into} lengths {i}") for i in range(len(KINDS))]
    found = []
    for (matches, lengths), kind in zip(names, KINDS, strict=True):
        hinted = text.rlike(kind.hint)
        found.append(F.when(hinted, F.regexp_extract_all(text, F.lit(kind.pattern), F.lit(0))).alias(matches))
        found.append(F.when(hinted, F.transform(
            F.split(text, kind.pattern, -1), lambda g: F.length(g))).alias(lengths))
    df = docs.select(*kept, *found)
    both = [F.zip_with(matches, F.slice(lengths, 1, F.size(matches)), lambda m, g: g + F.length(m)).alias(lengths)
            for matches, lengths in names]
    df = df.select(*kept, *[F.col(m) for m, _ in names], *both)
    ends = [F.when(F.size(lengths) > 0, F.slice(_running(F.col(lengths), lambda x, y: x + y), 2, F.size(lengths)))
            for _, lengths in names]
    spans = [_spans_of(i, kind, text, F.col(names[i][0]), ends[i]) for i, kind in enumerate(KINDS)]
    return df.select(*kept, F.sort_array(F.concat(*spans)).alias(into))


def _joined(spans: Column) -> Column:
    names = F.array(*[F.lit(k.name) for k in KINDS])
    return F.array_join(F.transform(spans, lambda s: F.concat_ws(
        ":", F.get(names, s["kind"]), s["start"].cast("string"), s["end"].cast("string"))), ",")


def find_personal_data(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """One row per row of ``docs``: id, counts of the four base kinds, their digest, all spans.

    ``base_sha256`` digests the base spans, ``spans`` lists all of them, each
    joined by commas.  NULL and empty texts have none.  Repeated rows give
    repeated results; an empty table gives an empty one.  Other columns are
    ignored.
    """
    df = with_spans(docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text")))
    n_base = len(BASE_KINDS)
    counts = [F.size(F.filter("personal_data", _of_kind(i))).cast("long").alias(f"n_{name}")
              for i, name in enumerate(BASE_KINDS)]
    base = F.filter("personal_data", lambda s: s["kind"] < n_base)
    return df.select(F.col("id").alias(id_col), *counts, F.sha2(_joined(base), 256).alias("base_sha256"),
                     _joined(F.col("personal_data")).alias("spans"))


def _of_kind(number: int):
    return lambda s: s["kind"] == number


def mask_personal_data(docs: DataFrame, text_col: str = "text") -> DataFrame:
    """``docs`` with every span replaced by its kind in brackets, such as ``[email]``.

    Where spans overlap, the first one gives its name to all that it touches.
    NULL texts stay NULL; all other columns and rows stay as they are.
    """
    spans, ends, text = "personal data spans", "personal data ends", F.col(text_col)
    names = F.array(*[F.lit(k.name) for k in KINDS])
    df = with_spans(docs, text_col, spans).withColumn(ends, F.transform(spans, lambda x: x["end"]))
    df = df.withColumn(ends, F.when(F.size(ends) > 0, _running(F.col(ends), lambda x, y: F.greatest(x, y))))
    pieces = F.transform(F.arrays_zip(F.col(spans).alias("span"), F.slice(ends, 1, F.size(spans)).alias("before")),
                         lambda x: F.when(x["span"]["start"] >= x["before"], F.concat(
                             F.substr(text, x["before"] + 1, x["span"]["start"] - x["before"]),
                             F.lit("["), F.get(names, x["span"]["kind"]), F.lit("]"))).otherwise(""))
    masked = F.concat(F.array_join(pieces, ""), F.substr(text, F.element_at(ends, -1) + 1))
    out = df.withColumn(text_col, F.when(F.size(spans) > 0, masked).otherwise(text))
    return out.select(*[F.col(f"`{c}`") for c in docs.columns])
