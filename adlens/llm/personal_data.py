"""Personal data found from anchors.

One Aho-Corasick pass finds the anchors of a text: at-signs, plus signs,
digits, address schemes and identifier words such as ``IBAN``.  From each
anchor a small parser expands to the boundaries of the address, number or
account and validates it, so only the surroundings of anchors are parsed.

Kinds of spans:

* ``email``: local part, at-sign, host with a dot
* ``ip``: four dotted numbers up to 255
* ``card``: 14 to 19 digits, single blanks or hyphens between them, valid by
  the Luhn checksum
* ``phone``: a plus sign and 10 to 15 digits with usual separators
* ``login``: an address with a scheme and a user before the host
* ``account``: the number after an identifier word; an IBAN must pass its
  checksum

Spans of one kind never overlap; spans of different kinds may.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from functools import lru_cache

import ahocorasick
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

KINDS = ("email", "ip", "card", "phone", "login", "account")
IDENTIFIER_WORDS = ("iban", "account number", "account no", "passport number", "passport no",
                    "social security number", "ssn", "tax id")

SPANS = "array<struct<kind: string, start: int, end: int, text: string>>"

_LOCAL = frozenset("ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789._%+-")
_HOST = re.compile(r"[A-Za-z0-9-]+(?:\.[A-Za-z0-9-]+)+")
_DIGITS = re.compile(r"[0-9]+")
_DOTTED = re.compile(r"([0-9]+)\.([0-9]+)\.([0-9]+)\.([0-9]+)")
_GROUPED = re.compile(r"[0-9](?:[ -]?[0-9])+")
_DIALLED = re.compile(r"\+[0-9][ ().0-9-]+[0-9]")
_LOGIN = re.compile(r"://[^\s/@:]+(?::[^\s/@]*)?@[A-Za-z0-9.-]+(?::[0-9]+)?(?:/[^\s\"'<>]*)?")
_NUMBER = re.compile(r"[\s:#=]{1,4}([A-Z0-9](?:[ -]?[A-Z0-9]){5,33})(?![A-Za-z0-9])")
_IBAN = re.compile(r"[A-Z]{2}[0-9]{2}[A-Z0-9]{11,30}")


@lru_cache(maxsize=1)
def _anchors() -> ahocorasick.Automaton:
    found = ahocorasick.Automaton()
    for sign, what in (("@", "at"), ("+", "plus"), ("://", "scheme")):
        found.add_word(sign, (what, len(sign)))
    for digit in "0123456789":
        found.add_word(digit, ("digit", 1))
    for word in IDENTIFIER_WORDS:
        for form in {word, word.upper(), word.title(), word.capitalize()}:
            found.add_word(form, ("identifier", len(form)))
    found.make_automaton()
    return found


def _passes_luhn(digits: str) -> bool:
    doubled = sum(sum(divmod(2 * int(d), 10)) for d in digits[-2::-2])
    return (doubled + sum(map(int, digits[-1::-2]))) % 10 == 0


def _is_account(code: str) -> bool:
    if _IBAN.fullmatch(code):
        return int("".join(str(int(c, 36)) for c in code[4:] + code[:4])) % 97 == 1
    return sum(c.isdigit() for c in code) >= 6


def find_spans(text: str | None) -> list[tuple[str, int, int]]:
    """``(kind, start, end)`` in code points, by start and then by kind."""
    if not text:
        return []
    spans = []
    past = dict.fromkeys(KINDS, 0)  # where the next span of a kind may begin

    def keep(kind: str, start: int, end: int, valid: bool = True) -> None:
        past[kind] = end
        if valid:
            spans.append((kind, start, end))

    for last, (anchor, length) in _anchors().iter(text):
        at = last - length + 1
        if anchor == "digit":
            if at >= past["ip"]:
                if match := _DOTTED.match(text, at):
                    keep("ip", at, match.end(), all(len(p.lstrip("0")) <= 3 and int(p) <= 255
                                                    for p in match.groups()))
                else:
                    past["ip"] = _DIGITS.match(text, at).end()
            if at >= past["card"]:
                if match := _GROUPED.match(text, at):
                    digits = match[0].replace(" ", "").replace("-", "")
                    keep("card", at, match.end(), 14 <= len(digits) <= 19 and _passes_luhn(digits))
                else:
                    past["card"] = at + 1
        elif anchor == "at":
            start = at
            while start > past["email"] and text[start - 1] in _LOCAL:
                start -= 1
            if start < at and (match := _HOST.match(text, at + 1)):
                keep("email", start, match.end())
        elif anchor == "plus":
            if at >= past["phone"] and (match := _DIALLED.match(text, at)):
                keep("phone", at, match.end(), 10 <= sum(c.isdigit() for c in match[0]) <= 15)
        elif anchor == "scheme":
            start = at
            while start > past["login"] and text[start - 1].isascii() and text[start - 1].isalpha():
                start -= 1
            if start < at and (match := _LOGIN.match(text, at)):
                keep("login", start, match.end())
        elif at >= past["account"] and not text[at - 1:at].isalnum():
            if match := _NUMBER.match(text, last + 1):
                if _is_account(match[1].replace(" ", "").replace("-", "")):
                    keep("account", *match.span(1))
    spans.sort(key=lambda s: (s[1], KINDS.index(s[0])))
    return spans


def personal_data_spans(text: Column) -> Column:
    """All spans of a text column, as ``array<struct<kind, start, end, text>>``.

    A NULL or empty text has none.
    """
    def run(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        for texts in batches:
            yield pd.Series([[{"kind": kind, "start": start, "end": end, "text": text[start:end]}
                              for kind, start, end in find_spans(text)] for text in texts],
                            dtype=object)
    run.__annotations__ = {"batches": Iterator[pd.Series], "return": Iterator[pd.Series]}
    return F.pandas_udf(run, SPANS)(text)


def find_personal_data(docs: DataFrame) -> DataFrame:
    """``(doc_id, spans)`` for every row of ``docs(doc_id, text)``.

    Rows are handled one by one: repeated rows give repeated results, a NULL
    id stays NULL, and other columns are ignored.
    """
    return docs.select("doc_id", personal_data_spans(F.col("text")).alias("spans"))
