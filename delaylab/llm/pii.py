"""Personal data in texts: patterns propose spans, checksums confirm them, and words close by
raise or lower their score."""

from __future__ import annotations

import re
from collections.abc import Iterator
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from delaylab.llm.bytetext import bound_batches, texts_of

#: Kinds in the order in which spans are listed. A beside_card or beside_phone is one that other numbers
#: follow or precede, so that the whole stretch of digits is none.
KINDS = ("email", "ip", "card", "phone", "beside_card", "beside_phone", "iban", "secret")
#: Spans with a lower score are dropped.
LEAST_SCORE = 0.5
#: Characters before a span in which its context words count.
NEARBY = 40

_LOCAL_PART = frozenset("ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789._%+-")
_DOMAIN = re.compile(r"@[A-Za-z0-9-]+(?:\.[A-Za-z0-9-]+)+")
_IP = re.compile(r"(?<![0-9])[0-9]+(?:\.[0-9]+){3}")
_CARD = re.compile(r"[0-9](?:[ -]?[0-9])+")
#: What a card looks like among other numbers: 16 to 19 digits in one piece, or four by four.
_INNER_CARD = re.compile(r"(?<![0-9])(?=([0-9]{16,19}|[0-9]{4}(?:[ -][0-9]{4}){3})(?![0-9]))")
_PHONE = re.compile(r"\+[0-9][ ().0-9-]+[0-9]")
_IBAN = re.compile(r"(?<![A-Za-z0-9])([A-Z]{2})[0-9]{2}(?= ?[A-Z0-9])")
#: Characters of an IBAN, spaces aside, and the countries whose IBANs have as many.
_IBAN_LENGTHS = {
    15: "NO", 16: "BE", 18: "DK FI FK FO GL NL SD", 19: "MK SI", 20: "AT BA EE KZ LT LU MN XK",
    21: "CH HR LI LV", 22: "BG BH CR DE GB GE IE ME RS VA", 23: "AE GI IL IQ OM SO TL",
    24: "AD CZ ES MD PK RO SA SE SK TN VG", 25: "AO CV GW LY MZ PT ST", 26: "DZ IR IS TR",
    27: "BI CF CG CM DJ FR GA GQ GR IT KM MC MG MR SM TD",
    28: "AL AZ BF BJ BY CI CY DO GT HN HU LB MA ML NE NI PL SN SV TG", 29: "BR EG PS QA UA", 30: "JO KW MU YE",
    31: "MT SC", 32: "LC", 33: "RU",
}
_REST = r"(?: ?[A-Z0-9]){%s}(?![A-Za-z0-9])"
_IBAN_RESTS = {country: re.compile(_REST % (n - 4)) for n, countries in _IBAN_LENGTHS.items() for country in countries.split()}
_OTHER_IBAN_REST = re.compile(_REST % "11,30")
_SECRET = re.compile(r"(?<![A-Za-z0-9_])(?=[A-Za-z_]*[0-9])[A-Za-z0-9_]{24,}(?![A-Za-z0-9_])")
#: A value with a digit that is assigned to a name such as password or api_key.
_ASSIGNED = re.compile(
    r"(?i)(?:token|secret|passw(?:or)?d|pwd|api[_-]?key|credentials?)[\"']?\s{0,9}[:=]\s{0,9}[\"']?(?=[^\s\"',;0-9]*[0-9])([^\s\"',;]{5,}[^\s\"',;.!?)\]}])"
)
_SECRET_WORDS = re.compile(r"(?i)token|secret|password|passwd|api.?key|credential|bearer")
_HARMLESS_WORDS = re.compile(r"(?i)sha-?[0-9]+|md5|checksum|commit|example")
_ANY = re.compile("[0-9@]")


class Span(NamedTuple):
    kind: str
    start: int
    end: int
    score: float


def passes_luhn(digits: str) -> bool:
    """Whether the digits, read from the right with every second one doubled, sum to a multiple of 10."""
    doubled = (sum(divmod(2 * int(x), 10)) for x in digits[-2::-2])
    return (sum(map(int, digits[::-2])) + sum(doubled)) % 10 == 0


def passes_mod97(account: str) -> bool:
    """Whether an IBAN without spaces, its first four characters moved to the end and its
    letters read as 10 to 35, leaves 1 when divided by 97."""
    return int("".join(str(int(x, 36)) for x in account[4:] + account[:4])) % 97 == 1


def find_spans(text: str | None) -> list[Span]:
    """The personal data of one text by kind, then place, in characters with an exclusive end.

    Within a kind spans don't overlap. A proposed span that fails its check is dropped and
    the search goes on behind it, or for an IBAN at the next word. The time is linear in the
    text's length.
    """
    if not text or not _ANY.search(text):
        return []
    found = [*_emails(text), *_numbers(text)]
    return [span for span in found if span.score >= LEAST_SCORE]


def _emails(text: str) -> Iterator[Span]:
    free = 0
    for match in _DOMAIN.finditer(text):
        start = match.start()
        while start > free and text[start - 1] in _LOCAL_PART:
            start -= 1
        if start < match.start():
            free = match.end()
            yield Span("email", start, free, 1.0)


def _numbers(text: str) -> Iterator[Span]:
    for match in _IP.finditer(text):
        if all(len(part.lstrip("0")) <= 3 and int(part.lstrip("0") or 0) <= 255 for part in match[0].split(".")):
            yield Span("ip", *match.span(), 0.9)
    beside = []
    for match in _CARD.finditer(text):
        if len(match[0]) < 38 and 16 <= len(digits := re.sub("[ -]", "", match[0])) <= 19 and passes_luhn(digits):
            yield Span("card", *match.span(), 0.9)
        elif len(match[0]) > 16:
            beside += _inner_cards(text, *match.span())
    inner_phones = []
    for match in _PHONE.finditer(text):
        if 8 <= (digits := sum(x.isdigit() for x in match[0])) <= 15:
            yield Span("phone", *match.span(), 0.8)
        elif digits > 15:
            inner_phones += _inner_phone(match[0], match.start())
    yield from beside
    yield from inner_phones
    yield from _ibans(text)
    assigned = [match.span(1) for match in _ASSIGNED.finditer(text)]
    yield from (Span("secret", *span, 0.8) for span in assigned)
    taken = {start for start, _ in assigned}
    for match in _SECRET.finditer(text):
        if match.start() in taken:
            continue
        near = text[max(0, match.start() - NEARBY) : match.start()]
        score = 0.3 + 0.5 * bool(_SECRET_WORDS.search(near)) - 0.2 * bool(_HARMLESS_WORDS.search(near))
        yield Span("secret", *match.span(), score)


def _inner_cards(text: str, start: int, end: int) -> Iterator[Span]:
    """Cards within a stretch of numbers that is no card as a whole."""
    free = start
    for match in _INNER_CARD.finditer(text, start, end):
        if match.start() >= free and passes_luhn(re.sub("[ -]", "", match[1])):
            free = match.end(1)
            yield Span("beside_card", match.start(), free, 0.8)


def _inner_phone(numbers: str, start: int) -> Iterator[Span]:
    """The longest phone number that a stretch of too many digits begins with, up to a space."""
    digits, end = 0, 0
    for match in re.finditer("[^ ]+", numbers):
        digits += sum(x.isdigit() for x in match[0])
        if digits > 15:
            break
        end = match.end() if digits >= 8 else 0
    if end:
        yield Span("beside_phone", start, start + end, 0.7)


def _ibans(text: str) -> Iterator[Span]:
    """IBANs end at their country's length, whatever code or number follows after a space.
    Those of countries without a known length take the longest stretch."""
    free = 0
    for match in _IBAN.finditer(text):
        rest = _IBAN_RESTS.get(match[1], _OTHER_IBAN_REST).match(text, match.end())
        if match.start() >= free and rest and passes_mod97((match[0] + rest[0]).replace(" ", "")):
            free = rest.end()
            yield Span("iban", match.start(), free, 0.9)


_SPANS = "array<struct<kind: string, start: long, end: long, score: double>>"


def personal_data(docs: DataFrame) -> DataFrame:
    """``doc_id`` and the ``spans`` of each whole text, as ``find_spans`` lists them.

    Other columns are ignored. Null and empty texts have no spans. Each row is judged
    alone, so repeated rows and rows without ``doc_id`` come back as they are.
    """
    kind = pa.list_(pa.struct([("kind", pa.string()), ("start", pa.int64()), ("end", pa.int64()), ("score", pa.float64())]))

    def found(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            spans = [[span._asdict() for span in find_spans(text.as_py())] for text in batch.column(1)]
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(spans, kind)], ["doc_id", "spans"])

    columns = texts_of(docs)
    return columns.mapInArrow(found, f"doc_id long, spans {_SPANS}")


def redacted(text: str | None) -> str | None:
    """The text with each span, or overlapping spans together, replaced by its kind in brackets."""
    spans = sorted(find_spans(text), key=lambda span: (span.start, -span.end))
    if not spans:
        return text
    parts, free = [], 0
    for span in spans:
        if span.start >= free:
            parts += [text[free : span.start], f"[{span.kind.removeprefix('beside_')}]"]
        free = max(free, span.end)
    return "".join([*parts, text[free:]])


def redact(docs: DataFrame) -> DataFrame:
    """``docs`` with personal data in ``text`` replaced. All rows and other columns stay."""
    bound_batches(docs.sparkSession)
    return docs.withColumn("text", F.udf(redacted, T.StringType(), useArrow=True)("text"))
