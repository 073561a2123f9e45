"""Find personal data and credentials in texts.

Patterns propose spans, validators (ranges, digit counts, the Luhn and mod-97
checksums) confirm them, and words beside a span adjust its score.  In a list,
such a word counts for all entries that stand close together, in a table for
the column it heads.  Mail and network addresses, cards and international phone
numbers stand on their own; the other kinds need a checksum, a known prefix or
a telling word.
"""

from __future__ import annotations

import re
from collections.abc import Callable, Iterator
from dataclasses import dataclass

import pyarrow as pa
from pyspark.sql import DataFrame

NEARBY = 32  # characters on each side of a span that are searched for context words
ACCEPTED = 0.5

SPANS = "array<struct<kind:string,start:bigint,end:bigint,score:double>>"


def digits(text: str) -> str:
    return "".join(c for c in text if c in "0123456789")


def luhn(number: str) -> bool:
    """The checksum of payment cards."""
    doubled = [int(c) if i % 2 == 0 else sum(divmod(2 * int(c), 10)) for i, c in enumerate(reversed(digits(number)))]
    return sum(doubled) % 10 == 0


def mod_97(account: str) -> bool:
    """The checksum of international bank account numbers."""
    account = account.replace(" ", "")
    return int("".join(str(int(c, 36)) for c in account[4:] + account[:4])) % 97 == 1


@dataclass(frozen=True)
class Kind:
    """A kind of span: ``score`` once confirmed, ``near`` more with a context word beside it."""

    name: str
    pattern: re.Pattern[str]
    confirm: Callable[[str], bool]
    score: float
    context: re.Pattern[str]
    near: float = 0.4


def _words(*words: str) -> re.Pattern[str]:
    return re.compile("|".join(words), re.IGNORECASE)


# Countries by the number of characters in their international bank account numbers.
IBAN_COUNTRIES = {
    15: "NO", 16: "BE", 18: "DK FI FO GL NL", 19: "MK SI", 20: "AT BA EE KZ LT LU XK", 21: "CH HR LI LV",
    22: "BG BH CR DE GB GE IE ME RS VA", 23: "AE GI IL IQ", 24: "AD CZ ES MD PK RO SA SE SK TN VG", 25: "PT", 26: "IS TR",
    27: "FR GR IT MC MR SM", 28: "AL AZ CY DO GT HU LB PL", 29: "BR EG PS QA UA", 30: "JO KW MU", 31: "MT",
}
_IBAN = "|".join(f"(?:{names.replace(' ', '|')})[0-9]{{2}}(?: ?[A-Z0-9]){{{n - 4}}}" for n, names in IBAN_COUNTRIES.items())

_LOCAL = frozenset("abcdefghijklmnopqrstuvwxyzABCDEFGHIJKLMNOPQRSTUVWXYZ0123456789._%+-")
_DOMAIN = re.compile(r"[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+")

KINDS = [
    Kind(
        "ip",
        re.compile(r"(?<![0-9])[0-9]+\.[0-9]+\.[0-9]+\.[0-9]+"),
        lambda s: all(len(p) <= 3 and int(p or 0) <= 255 for p in (part.lstrip("0") for part in s.split("."))),
        0.6,
        _words("address", "host", "server", r"\bip\b"),
    ),
    Kind(
        "card",
        re.compile(r"[0-9](?:[ -]?[0-9])+"),
        lambda s: 14 <= len(digits(s)) <= 19 and luhn(s),
        0.6,
        _words("card", "visa", "credit", "pay"),
    ),
    Kind(
        "phone",
        re.compile(r"\+[0-9][ ().0-9-]+[0-9]"),
        lambda s: 10 <= len(digits(s)) <= 15,
        0.6,
        _words("phone", "call", r"\btel", "mobile", "fax"),
    ),
    Kind(
        "iban",
        re.compile(f"(?<![A-Z0-9])(?:{_IBAN})(?![A-Za-z0-9])"),
        mod_97,
        0.8,
        _words("iban", "account", "bank"),
        0.2,
    ),
    # A card beside other numbers, such as its expiry date, as cards are printed: in groups or without a gap.
    Kind(
        "card_in_numbers",
        re.compile(r"(?<![0-9])(?=([3-6][0-9]{3}([ -]?)[0-9]{4}\2[0-9]{4}\2[0-9]{4}(?![0-9])|3[0-9]{3}([ -]?)[0-9]{6}\3[0-9]{4,5}(?![0-9])))"),
        luhn,
        0.3,
        _words("card", "visa", "credit", "pay", "exp", r"\b[01]?[0-9]/[0-9]{2}"),
    ),
    Kind("access_key", re.compile(r"(?<![A-Za-z0-9])AKIA[A-Z0-9]{16}(?![A-Za-z0-9])"), lambda s: True, 0.8, _words("key"), 0.2),
    Kind(
        "secret",
        re.compile(r"(?<![A-Za-z0-9])[A-Za-z0-9]{16,}(?![A-Za-z0-9])"),
        lambda s: bool(re.search("[0-9]", s) and re.search("[A-Za-z]", s)),
        0.2,
        _words("password", "passwd", "token", "secret", "api.?key"),
        0.6,
    ),
    Kind(
        "national_id",
        re.compile(r"(?<![0-9-])[0-9]{3}-[0-9]{2}-[0-9]{4}(?![0-9-])"),
        lambda s: s[:3] not in ("000", "666") and s[0] != "9" and s[4:6] != "00" and s[7:] != "0000",
        0.3,
        _words("social", r"\bssn", "security"),
    ),
]
BASE = ("email", "ip", "card", "phone")
ORDER = {name: i for i, name in enumerate(("email", *(k.name for k in KINDS)))}
_ANY = re.compile("[0-9@]|AKIA")
_SEPARATOR = re.compile("[,;|\t]")


def _emails(text: str) -> Iterator[tuple[int, int]]:
    """Mail addresses, left to right; each ``@`` is looked at once, so long unbroken texts cost no more than others."""
    done, at = 0, text.find("@")
    while at >= 0:
        start = at
        while start > done and text[start - 1] in _LOCAL:
            start -= 1
        if start < at and (domain := _DOMAIN.match(text, at + 1)):
            done = domain.end()
            yield start, done
        else:
            done = max(done, at)
        at = text.find("@", max(at + 1, done))


def _headed(text: str, kind: Kind, spans: list[tuple[int, int]]) -> Iterator[bool]:
    """Whether each span is in a table column with a context word in its header.

    Successive lines with equally many cells are a table, the first one its header.
    """
    waiting, begin, heads = iter(spans), 0, []
    span = next(waiting, None)
    for line in text.split("\n"):
        cells = _SEPARATOR.split(line)
        if len(cells) != len(heads):
            heads = cells
        end = begin
        for head, cell in zip(heads, cells):
            end += len(cell) + 1
            while span and span[0] < end:
                yield 1 < len(cells) and len(head) <= NEARBY and bool(kind.context.search(head))
                span = next(waiting, None)
        begin += len(line) + 1
        if not span:
            return


def _in_context(text: str, kind: Kind, spans: list[tuple[int, int]]) -> list[bool]:
    """Whether each span has a context word beside it or above its column, or a close neighbour in context."""
    near = [
        bool(kind.context.search(text, max(0, start - NEARBY), start) or kind.context.search(text, end, end + NEARBY)) for start, end in spans
    ]
    if not all(near):
        near = [a or b for a, b in zip(near, _headed(text, kind, spans), strict=True)]
    for i in range(1, len(spans)):
        near[i] = near[i] or near[i - 1] and spans[i][0] - spans[i - 1][1] <= NEARBY
    for i in reversed(range(1, len(spans))):
        near[i - 1] = near[i - 1] or near[i] and spans[i][0] - spans[i - 1][1] <= NEARBY
    return near


def _confirmed(text: str, kind: Kind) -> list[tuple[int, int]]:
    """Spans that match a kind's pattern and pass its validator."""
    if kind.name != "card_in_numbers":
        return [match.span() for match in kind.pattern.finditer(text) if kind.confirm(match[0])]
    card = next(k for k in KINDS if k.name == "card")
    others = [run.span() for run in card.pattern.finditer(text) if len(run[0]) > 14 and not card.confirm(run[0])]
    return [match.span(1) for run in others for match in kind.pattern.finditer(text, *run) if kind.confirm(match[1])]


def find(text: str) -> list[tuple[str, int, int, float]]:
    """(kind, start, end, score) of every accepted span, by start and then kind; positions count characters."""
    if not _ANY.search(text):
        return []
    found = [("email", start, end, 1.0) for start, end in _emails(text)]
    for kind in KINDS:
        spans = _confirmed(text, kind)
        for (start, end), near in zip(spans, _in_context(text, kind, spans)):
            score = kind.score + kind.near * near
            if score >= ACCEPTED:
                found.append((kind.name, start, end, round(score, 2)))
    return sorted(found, key=lambda x: (x[1], ORDER[x[0]]))


def _found(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    fields = ("kind", "start", "end", "score")
    for batch in batches:
        rows = [[dict(zip(fields, x)) for x in find(text.as_py() or "")] for text in batch["text"]]
        kind = pa.list_(pa.struct([("kind", pa.string()), ("start", pa.int64()), ("end", pa.int64()), ("score", pa.float64())]))
        yield pa.RecordBatch.from_arrays([batch["doc_id"], pa.array(rows, kind)], ["doc_id", "spans"])


def find_personal_data(docs: DataFrame) -> DataFrame:
    """``doc_id`` and ``spans`` of every row: kind, start, end (exclusive) and score of each find.

    A null or empty text has no spans.  Spans of different kinds may overlap.
    """
    return docs.select("doc_id", "text").mapInArrow(_found, f"doc_id bigint, spans {SPANS}")
