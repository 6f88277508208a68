"""Canonical JSON text, the change-detection fingerprint built on it, and walking JSON text by position.

Values are decoded one at a time where they stand in the text, so a document is
taken apart without changing a character of what is kept, whatever its size.
"""

from __future__ import annotations

import hashlib
import json
import re
import uuid
from collections.abc import Callable, Iterator
from decimal import Decimal
from typing import Any

import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql import functions as F

_BLANK = re.compile(r"[ \t\n\r]*")
# Numbers that the plain writer may not print in canonical form: those with an exponent,
# a zero fraction, many leading zeros or many digits.  They stand where a value starts.
_ODD_NUMBER = re.compile(r"(?:^|[:\[,])\s*-?(?:[0-9.]+[eE]|0\.000|[0-9]{16,}\.|[0-9]+\.(?:0+(?![0-9])|[0-9]{15}))")
_MARK = uuid.uuid4().hex


def _reject(name: str) -> None:
    raise ValueError(f"{name} is not JSON")


DECODER = json.JSONDecoder(parse_constant=_reject)


def _plain_number(text: str) -> int | float | str:
    """A fractional or exponent number, as an integer where it is one, else marked decimal text."""
    value = float(text)
    if value in (float("inf"), float("-inf")):
        return _MARK + text  # no double is near it, so it stays as written
    return int(value) if value.is_integer() else f"{_MARK}{Decimal(repr(value)):f}"


_EXACT_DECODER = json.JSONDecoder(parse_constant=_reject, parse_float=_plain_number)


def canonical_text(value: Any, text: str) -> str:
    """Canonical text of a decoded value that was written as ``text``.

    Compact, object keys sorted by code point at every depth, non-ASCII characters
    raw, integers in plain digits, other numbers as the shortest decimal that reads
    back to the same double, without exponent, zero fractions as integers.
    """
    odd = _ODD_NUMBER.search(text) is not None
    if odd:
        value = _EXACT_DECODER.decode(text)
    found = json.dumps(value, sort_keys=True, separators=(",", ":"), ensure_ascii=False)
    if odd and _MARK in found:
        found = re.sub(f'"{_MARK}([^"]*)"', r"\1", found)
    return valid_text(found)


def valid_text(text: str) -> str:
    """The text with half surrogate pairs, which escapes can spell but UTF-8 cannot, as question marks."""
    return text if text.isascii() else text.encode("utf-8", "replace").decode("utf-8")


def fingerprint(canonical: str) -> int:
    """First 15 hex digits of the MD5 of the canonical text, as an integer."""
    return int(hashlib.md5(canonical.encode("utf-8")).hexdigest()[:15], 16)


def skip_blank(text: str, at: int) -> int:
    return _BLANK.match(text, at).end()


def value_end(key: str, text: str, at: int) -> int:
    """Where the value that starts at ``at`` ends."""
    return DECODER.raw_decode(text, at)[1]


def elements(text: str, at: int) -> Iterator[tuple[int, int, Any]]:
    """Start, end and value of every element of the array that opens at ``at``.

    The last item is the array's own end, with equal start and end.
    """
    at = skip_blank(text, at + 1)
    more = text[at:at + 1] != "]"
    while more:
        value, end = DECODER.raw_decode(text, at)
        yield at, end, value
        at = skip_blank(text, end)
        more = text[at:at + 1] == ","
        if more:
            at = skip_blank(text, at + 1)
    if text[at:at + 1] != "]":
        raise ValueError(f"array not closed at {at}")
    yield at + 1, at + 1, None


def members(text: str, at: int, end_of: Callable[[str, str, int], int] = value_end) -> Iterator[tuple[str, int, int]]:
    """Key, start and end of every member of the object that opens at ``at``.

    ``end_of`` tells where a value ends, so a caller can take a value apart on the way.
    The last item is the object's own end, with equal start and end.
    """
    at = skip_blank(text, at + 1)
    more = text[at:at + 1] != "}"
    while more:
        start = at
        key, at = DECODER.raw_decode(text, at)
        at = skip_blank(text, at)
        if not isinstance(key, str) or text[at:at + 1] != ":":
            raise ValueError(f"no member at {start}")
        at = end_of(key, text, skip_blank(text, at + 1))
        yield key, start, at
        at = skip_blank(text, at)
        more = text[at:at + 1] == ","
        if more:
            at = skip_blank(text, at + 1)
    if text[at:at + 1] != "}":
        raise ValueError(f"object not closed at {at}")
    yield "", at + 1, at + 1


def with_member(text: str, key: str, value: str) -> str:
    """Object text with a member put first; an earlier member of that name goes, all else stays as written."""
    *parts, _ = members(text, 0)
    kept = [text[start:end] for name, start, end in parts if name != key]
    return "{" + ",".join([f"{json.dumps(key)}:{value}", *kept]) + "}"


def canonical_or_none(text: str | None) -> str | None:
    """Canonical text of JSON text; none if it is not JSON."""
    try:
        return None if text is None else canonical_text(DECODER.decode(text), text)
    except (ValueError, RecursionError):
        return None


def canonical_json(json_text: Column | str) -> Column:
    """Canonical text of a JSON value given as text (see ``canonical_text``); null if it is not JSON."""

    def canon(texts: pa.Array) -> pa.Array:
        return pa.array([canonical_or_none(t) for t in texts.to_pylist()], pa.string())

    return F.arrow_udf(canon, "string")(json_text)


def cdc_fingerprint(canonical: Column | str) -> Column:
    """First 15 hex digits of the MD5 of the canonical text, as a bigint (0 <= v < 2^60)."""
    return F.conv(F.substring(F.md5(canonical), 1, 15), 16, 10).cast("bigint")
