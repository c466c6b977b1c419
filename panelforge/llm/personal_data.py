"""Finding and masking personal data.

Regular expressions propose spans, checks of value ranges and checksums confirm
them, and words nearby adjust a score. Kinds that are certain by their form are
always kept; the others need enough score. Everything is made of DataFrame
expressions and runs where the text is."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

BASE_KINDS = ("email", "ip", "card", "phone")
# The patterns never step back over characters they have taken, so the time
# stays in proportion to the text. \G lets a match begin where the last ended.
PATTERNS = {
    "email": r"(?:\G|(?<![A-Za-z0-9._%+-]))[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++",
    "ip": r"(?<![0-9])[0-9]++(?:\.[0-9]++){3}",
    "card": r"[0-9](?:[\x20-]?+[0-9])++",
    "phone": r"\+[0-9][\x20().0-9-]+[0-9]",
    "iban": r"(?<![A-Za-z0-9])[A-Z]{2}[0-9]{2}(?:\x20?[A-Z0-9]{4}){2,7}(?:\x20?[A-Z0-9]{1,3})?(?![A-Za-z0-9])",
    "social": r"(?<![0-9-])[0-9]{3}-[0-9]{2}-[0-9]{4}(?![0-9-])",
}
# A text without this character holds no span of the kind.
NEEDS = {"email": "@", "phone": "+", "ip": ".", "social": "-"}
OCTET = "0*(?:25[0-5]|2[0-4][0-9]|1[0-9]{2}|[0-9]{1,2})"
# Score by form alone, and words nearby that raise it.
FORM_SCORE = {"email": 0.8, "ip": 0.6, "card": 0.7, "phone": 0.6, "iban": 0.7, "social": 0.4}
CONTEXT = {
    "email": r"(?i)\b(?:e-?mail|contact|courriel|correo|kontakt)",
    "ip": r"(?i)\b(?:ip|host|server|serveur|servidor)\b",
    "card": r"(?i)\b(?:card|visa|mastercard|credit|carte|karte|tarjeta)\b",
    "phone": r"(?i)\b(?:tel|phone|call|fax|mobile?|telefon|t[ée]l[ée]phone|tel[ée]fono)\b",
    "iban": r"(?i)\b(?:iban|account|bank|konto|compte|cuenta)\b",
    "social": r"(?i)\b(?:ssn|social security|taxpayer)\b",
}
CONTEXT_SCORE = 0.2
CONTEXT_CHARS = 40
BLOCK_CHARS = 256
KEPT_FROM = 0.6


def digits(value: Column) -> Column:
    return F.regexp_replace(value, "[^0-9]", "")


def luhn(number: Column) -> Column:
    """Whether a string of up to 20 digits passes the Luhn checksum."""
    single = F.lpad(number, 20, "0")
    # The digit sum of twice each digit.
    double = F.translate(single, "0123456789", "0246813579")
    total = F.lit(0)
    for i in range(1, 21):
        total = total + F.substring(double if i % 2 else single, i, 1).cast("int")
    return total % 10 == 0


def mod97(account: Column) -> Column:
    """Whether an account number without spaces passes the mod-97 check."""
    turned = F.split(F.concat(F.substring(account, 5, 40), F.substring(account, 1, 4)), "")

    def add(rest: Column, symbol: Column) -> Column:
        code = F.ascii(symbol)
        return F.when(code < 65, (rest * 10 + code - 48) % 97).otherwise((rest * 100 + code - 55) % 97)

    return F.aggregate(turned, F.lit(0), add) == 1


def confirmed(kind: str, value: Column) -> Column:
    """The value check of each kind."""
    if kind == "ip":
        return value.rlike(rf"^{OCTET}(?:\.{OCTET}){{3}}$")
    if kind == "card":
        return F.length(digits(value)).between(16, 19) & luhn(digits(value))
    if kind == "phone":
        return F.length(digits(value)).between(8, 15)
    if kind == "iban":
        return mod97(F.replace(value, F.lit(" "), F.lit("")))
    return F.lit(True)


def let(value: Column, body) -> Column:
    """``body(value)`` with ``value`` computed once per row."""
    return F.transform(F.array(value), body)[0]


def running(values: Column, join) -> Column:
    """``join`` of each value with all before it. Every pass doubles how far a
    value has looked back, so n values take n log n steps."""

    def reaches(all_values: Column) -> Column:
        return F.filter(F.array(*[F.lit(1 << i) for i in range(31)]), lambda r: r < F.size(all_values))

    def double(so_far: Column, reach: Column) -> Column:
        return F.transform(so_far, lambda x, i: F.when(i < reach, x).otherwise(join(F.get(so_far, i - reach), x)))

    return let(values, lambda v: F.aggregate(reaches(v), v, double))


def blocks(text: Column) -> Column:
    """The text in blocks of equal length, from which ``part`` cuts."""
    return F.regexp_extract_all(text, F.lit(f"(?s).{{1,{BLOCK_CHARS}}}"), F.lit(0))


def part(cut: Column, start: Column, end: Column) -> Column:
    """Code points from ``start`` to before ``end`` of a text cut in ``blocks``.
    Only the blocks that hold them are read, however long the text is."""
    first = F.floor(start / BLOCK_CHARS).cast("int")
    held = F.slice(cut, first + 1, F.floor(end / BLOCK_CHARS).cast("int") - first + 1)
    return F.substr(F.array_join(held, ""), start - first * BLOCK_CHARS + 1, end - start)


def kind_spans(text: Column, kind: str) -> Column:
    """Confirmed spans of one kind: array of (kind, start, end, score), in
    code points, the end exclusive."""
    pattern = PATTERNS[kind]
    found = F.regexp_extract_all(text, F.lit(pattern), F.lit(0))
    if kind in NEEDS:
        found = F.when(text.contains(NEEDS[kind]), found).otherwise(F.array().cast("array<string>"))

    def placed(values: Column) -> Column:
        """The confirmed matches with their places, which are the lengths before them."""
        sizes = F.zip_with(values, F.slice(F.split(text, pattern), F.lit(1), F.size(values)), lambda v, gap: F.length(gap) + F.length(v))
        spans = lambda ends: F.zip_with(values, ends, lambda v, end: F.struct(v.alias("value"), (end - F.length(v)).alias("start"), end.alias("end")))
        return F.filter(let(running(sizes, lambda a, b: a + b), spans), lambda s: confirmed(kind, s["value"]))

    def scored(cut: Column, s: Column) -> Column:
        near = part(cut, F.greatest(s["start"] - CONTEXT_CHARS, F.lit(0)), s["end"] + CONTEXT_CHARS)
        score = F.lit(FORM_SCORE[kind]) + F.when(near.rlike(CONTEXT[kind]), CONTEXT_SCORE).otherwise(0.0)
        return F.struct(F.lit(kind).alias("kind"), s["start"].alias("start"), s["end"].alias("end"), score.alias("score"))

    def keep(values: Column) -> Column:
        spans = let(blocks(text), lambda cut: F.transform(placed(values), lambda s: scored(cut, s)))
        return F.filter(spans, lambda s: s["score"] >= KEPT_FROM)

    none = F.array().cast("array<struct<kind:string,start:int,end:int,score:double>>")
    return let(found, lambda v: F.when(F.exists(v, lambda x: confirmed(kind, x)), keep(v)).otherwise(none))


def find_personal_data(docs: DataFrame, text_col: str = "text") -> DataFrame:
    """``docs`` with ``spans``: all spans of the whole text, by kind in the
    order of ``PATTERNS``, then by start. Spans of one kind never overlap;
    those of different kinds may.

    NULL and empty texts have none. Rows are judged one by one: none is dropped
    or merged. An existing column ``spans`` is replaced."""
    text = F.coalesce(F.col(text_col), F.lit(""))
    return docs.withColumn("spans", F.concat(*[kind_spans(text, kind) for kind in PATTERNS]))


def written_spans(spans: Column) -> Column:
    """``kind:start:end`` of each span, joined by commas."""
    return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")


def mask(text: Column, spans: Column) -> Column:
    """``text`` with each span replaced by its kind in angle brackets. Spans
    that overlap become one, named for the first. NULL stays NULL."""
    ordered = F.array_sort(F.transform(spans, lambda s: F.struct(s["start"].alias("start"), s["end"].alias("end"), s["kind"].alias("kind"))))

    def written(cut: Column, all_spans: Column, reached: Column) -> Column:
        """``reached``: how far each span and those before it extend."""

        def step(s: Column, i: Column) -> Column:
            before = F.coalesce(F.get(reached, i - 1), F.lit(0))
            return F.when(s["start"] >= before, F.concat(part(cut, before, s["start"]), F.lit("<"), F.upper(s["kind"]), F.lit(">"))).otherwise("")

        last = F.element_at(reached, -1)
        return F.concat(F.array_join(F.transform(all_spans, step), ""), part(cut, last, F.greatest(last, F.size(cut) * BLOCK_CHARS)))

    reach = lambda all_spans: running(F.transform(all_spans, lambda s: s["end"]), F.greatest)
    masked = let(blocks(text), lambda cut: let(ordered, lambda o: let(reach(o), lambda reached: written(cut, o, reached))))
    return F.when(F.size(spans) == 0, text).otherwise(masked)
