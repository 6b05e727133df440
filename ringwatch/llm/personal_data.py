"""Personal data in texts, found by expanding anchors.

One pass of an Aho-Corasick automaton finds the anchors of a text: at-signs,
plus signs, digits, web schemes and words that introduce an account.  A small
parser for each kind then finds the bounds of the value around its anchors
and validates it.
"""

from __future__ import annotations

import re
from collections.abc import Iterator

import ahocorasick
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: Kinds in the order in which spans with the same start are listed.
KINDS = ("email", "ip", "card", "phone", "url_login", "account")

#: Words before an account number or another secret that names a person's account.
CUES = ("account", "acct", "iban", "ssn", "passport", "customer id", "user id", "username", "login",
        "password", "passwd", "api_key", "api key", "token", "konto", "compte", "cuenta")

LOCAL = frozenset("ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789._%+-")
DOMAIN = re.compile(r"@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++")
ADDRESS = re.compile(r"[0-9]++(?:\.[0-9]++){3}")
CARD = re.compile(r"[0-9](?:[ -]?[0-9])++")
PHONE = re.compile(r"\+[0-9][ ().0-9-]+[0-9]")
#: A web address that names a user before its host.
LOGIN = re.compile(r"://[^\s/@:]++(?::[^\s/@]*+)?@[^\s/]+")
#: After a cue: a separator and a value of 6 characters or more with a digit in it.
VALUE = re.compile(r"(?: (?:no|number|nr)\.?)?[ ]?[:=#][ ]?[\"']?((?=[A-Za-z_-]*[0-9])[A-Za-z0-9_-]{6,})", re.I)

Span = tuple[int, int, int]


def luhn(digits: str) -> bool:
    """Whether the last digit is the right check digit of a card number."""
    total = sum(int(d) for d in digits[-1::-2])
    return (total + sum(sum(divmod(2 * int(d), 10)) for d in digits[-2::-2])) % 10 == 0


def digits_of(value: str) -> str:
    return "".join(c for c in value if "0" <= c <= "9")


def anchors() -> ahocorasick.Automaton:
    automaton = ahocorasick.Automaton()
    for text, kind in [("@", "@"), ("+", "+"), ("://", ":"), *((str(d), "0") for d in range(10)),
                       *((form, "cue") for cue in CUES for form in (cue, cue.capitalize(), cue.upper()))]:
        automaton.add_word(text, kind)
    automaton.make_automaton()
    return automaton


def find(text: str, automaton: ahocorasick.Automaton) -> list[Span]:
    """Spans (start, index in KINDS, end) of one text, in order.

    Per kind, spans are the leftmost ones that don't overlap; a value that
    fails its check is dropped, and its characters aren't tried again.
    """
    spans: list[Span] = []
    email = ip = card = phone = login = 0  # ends of what each parser has read
    for last, kind in automaton.iter(text):
        if kind == "0":
            if last >= ip:
                match = ADDRESS.match(text, last)
                if match:
                    ip = match.end()
                    if all(len(part.lstrip("0")) <= 3 and int(part.lstrip("0") or 0) <= 255
                           for part in match[0].split(".")):
                        spans.append((last, 1, ip))
                else:  # nor does a later digit of the same number begin one
                    ip = _number_end(text, last)
            if last >= card:
                match = CARD.match(text, last)
                card = match.end() if match else last + 1
                if match and 14 <= len(digits := digits_of(match[0])) <= 19 and luhn(digits):
                    spans.append((last, 2, card))
        elif kind == "@":
            if last >= email:
                start = last
                while start > email and text[start - 1] in LOCAL:
                    start -= 1
                match = DOMAIN.match(text, last) if start < last else None
                if match:
                    email = match.end()
                    spans.append((start, 0, email))
        elif kind == "+":
            if last >= phone:
                match = PHONE.match(text, last)
                if match:
                    phone = match.end()
                    if 10 <= len(digits_of(match[0])) <= 15:
                        spans.append((last, 3, phone))
        elif kind == ":":
            if last - 2 >= login:
                match = LOGIN.match(text, last - 2)
                if match:
                    start = last - 2
                    while start > login and text[start - 1].isalpha():
                        start -= 1
                    login = match.end()
                    spans.append((start, 4, login))
        else:
            match = VALUE.match(text, last + 1)
            if match:
                spans.append((match.start(1), 5, match.end(1)))
    return sorted(set(spans))


_DIGITS = re.compile(r"[0-9]++")


def _number_end(text: str, start: int) -> int:
    return _DIGITS.match(text, start).end()


def find_personal_data(docs: DataFrame, key: str = "doc_id", text: str = "text") -> DataFrame:
    """One row per row of ``docs``: ``key`` and ``spans``, an array of (kind, start, end).

    Offsets count characters, the end is exclusive, and spans come by start
    and then in the order of ``KINDS``.  Whole texts are read; a null or
    empty text has no spans.  Other columns of ``docs`` are ignored, repeated
    rows come back as often as they came.
    """
    def scan(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        automaton = anchors()
        for batch in batches:
            yield pd.DataFrame({key: batch[key], "spans": [
                [(KINDS[k], a, b) for a, k, b in find(value, automaton)] if isinstance(value, str) else []
                for value in batch["text"]]})

    narrow = docs.select(F.col(key), F.col(text).alias("text"))
    kind = narrow.schema[key].dataType.simpleString()
    return narrow.mapInPandas(
        scan, f"`{key}` {kind}, spans array<struct<kind: string, start: long, end: long>>")
