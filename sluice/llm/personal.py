"""Find and redact personal data in texts.

Patterns propose spans, checksums confirm them, and words nearby adjust the
score. E-mail and IPv4 addresses, payment cards and international phone numbers
(the first four kinds) are kept whenever their check passes; account numbers,
national numbers and local phone numbers look like many other numbers, so they
must also reach a score. Patterns are anchored so that each runs in time
proportional to the text, however long a run of letters or digits it holds.
"""

from __future__ import annotations

import re
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql import functions as F

#: In the order in which spans are listed.
KINDS = ("email", "ip", "card", "phone", "iban", "national_id", "local_phone")
SPANS = "array<struct<kind:string,start:long,end:long,score:double>>"

_DOMAIN = re.compile(r"@[A-Za-z0-9-]+(?:\.[A-Za-z0-9-]+)+")
_NOT_LOCAL = re.compile(r"[^A-Za-z0-9._%+-]")
_IP = re.compile(r"(?<![0-9])[0-9]+(?:\.[0-9]+){3}")
_CARD = re.compile(r"[0-9](?:[ -]?[0-9])+")
_PHONE = re.compile(r"\+[0-9][ ().0-9-]+[0-9]")
_IBAN = re.compile(r"(?<![A-Za-z0-9])[A-Z]{2}[0-9]{2}(?: ?[A-Z0-9]{4}){2,7}(?: ?[A-Z0-9]{1,3})?(?![A-Za-z0-9])")
_NATIONAL = re.compile(r"(?<![0-9-])(?!000|666|9)[0-9]{3}-(?!00)[0-9]{2}-(?!0000)[0-9]{4}(?![0-9-])")
_LOCAL_PHONE = re.compile(r"(?<![0-9+().-])(?:\([0-9]{3}\) ?|[0-9]{3}[-.])[0-9]{3}[-.][0-9]{4}(?![0-9-])")

#: Words that make a kind likelier (in lower case), how far before the span they count, and the score to reach.
CONTEXT = {
    "email": ("mail", "contact", "write"), "ip": ("ip", "address", "host", "server"),
    "card": ("card", "visa", "credit", "payment"), "phone": ("phone", "call", "tel", "mobile", "fax"),
    "iban": ("iban", "account", "bank", "konto", "compte", "cuenta"), "national_id": ("ssn", "social security", "national", "tax id"),
    "local_phone": ("phone", "call", "tel", "mobile", "fax"),
}
REACH, THRESHOLD = 40, 0.5
#: Score of a span whose check passed, before its context is read.
_SCORES = {"email": 0.9, "ip": 0.7, "card": 0.8, "phone": 0.7, "iban": 0.9, "national_id": 0.4, "local_phone": 0.4}


def luhn(digits: str) -> bool:
    """The payment card check: from the right, every second digit doubled, cross sums add up to a multiple of ten."""
    odd, even = digits[::-1][::2], digits[::-1][1::2]
    return (sum(map(int, odd)) + sum(sum(divmod(2 * int(d), 10)) for d in even)) % 10 == 0


def mod97(account: str) -> bool:
    """The international account number check: country and check digits last, letters as 10 to 35, remainder 1."""
    return int("".join(str(int(c, 36)) for c in account[4:] + account[:4])) % 97 == 1


def _emails(text: str) -> Iterator[tuple[int, int]]:
    done = 0
    for match in _DOMAIN.finditer(text):
        # The local part is the run of its characters right before the @, and starts no earlier than the last match ended.
        start, low = match.start(), max(done, 0)
        while start > low and not _NOT_LOCAL.match(text, start - 1):
            start -= 1
        if start < match.start():
            done = match.end()
            yield start, done


def _digits(text: str) -> str:
    return re.sub("[^0-9]", "", text)


def _proposed(text: str) -> Iterator[tuple[str, int, int]]:
    if "@" in text:
        yield from (("email", *span) for span in _emails(text))
    for m in _IP.finditer(text):
        if all(len(rest := part.lstrip("0")) <= 3 and int(rest or 0) <= 255 for part in m[0].split(".")):
            yield "ip", *m.span()
    for m in _CARD.finditer(text):
        if len(m[0]) >= 16 and 16 <= len(digits := _digits(m[0])) <= 19 and luhn(digits):
            yield "card", *m.span()
    if "+" in text:
        for m in _PHONE.finditer(text):
            if 8 <= len(_digits(m[0])) <= 15:
                yield "phone", *m.span()
    for m in _IBAN.finditer(text):
        if 15 <= len(account := m[0].replace(" ", "")) <= 34 and mod97(account):
            yield "iban", *m.span()
    yield from (("national_id", *m.span()) for m in _NATIONAL.finditer(text))
    yield from (("local_phone", *m.span()) for m in _LOCAL_PHONE.finditer(text))


def find(text: str | None) -> list[tuple[str, int, int, float]]:
    """Kind, start, end (in code points, end exclusive) and score of each span, by kind, then start."""
    spans = []
    for kind, start, end in _proposed(text or ""):
        before = text[max(0, start - REACH):start].lower()
        score = min(1.0, _SCORES[kind] + 0.3 * any(word in before for word in CONTEXT[kind]))
        if kind in KINDS[:4] or score >= THRESHOLD:
            spans.append((kind, start, end, score))
    return spans


def _column(texts: pa.Array) -> pa.Array:
    kind = pa.struct([("kind", pa.string()), ("start", pa.int64()), ("end", pa.int64()), ("score", pa.float64())])
    return pa.array([[dict(zip(("kind", "start", "end", "score"), span)) for span in find(t.as_py())] for t in texts], pa.list_(kind))


def personal_spans(text: Column | str) -> Column:
    """The spans of personal data in a text column, by kind and start; null and empty texts have none.

    Spans of one kind never overlap; those of different kinds may. A candidate
    that fails its check is dropped whole.
    """
    return F.arrow_udf(_column, SPANS)(text)


def _redact(text: str | None) -> str | None:
    if text is None:
        return None
    parts, done = [], 0
    for start, end, kind in sorted((s, e, k) for k, s, e, _ in find(text)):
        if start >= done:
            parts += [text[done:start], f"<{kind.upper()}>"]
        done = max(done, end)
    return "".join([*parts, text[done:]])


def redacted(text: Column | str) -> Column:
    """The text with a tag such as <EMAIL> in place of each span; overlapping spans get the tag of the first. Null stays null."""
    return F.arrow_udf(lambda texts: pa.array([_redact(t.as_py()) for t in texts], pa.string()), "string")(text)
