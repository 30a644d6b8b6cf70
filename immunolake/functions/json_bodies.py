"""Strict reading of feed responses: ``{"value": [record, ...]}``.

A response is read once. What is not exactly one JSON text is refused, whatever its
size, and numbers keep the text that the response gives them (``12.50``, ``1e3``).
"""

from __future__ import annotations

import json
import re
from collections.abc import Callable, Iterable, Iterator

BLANKS = " \t\n\v\f\r"
_BLANKS = re.compile(r"[ \t\n\r]*")  # those that JSON allows between its parts


class Number(str):
    """A JSON number as written."""


def _refuse(constant: str) -> None:
    raise ValueError(f"{constant} is not JSON")


_DECODER = json.JSONDecoder(parse_float=Number, parse_int=Number, parse_constant=_refuse)


class _Text:
    """JSON text that comes in pieces; what has been read is given up when more is needed."""

    def __init__(self, pieces: Iterable[str]):
        self.pieces, self.text, self.at, self.ended = iter(pieces), "", 0, False

    def more(self) -> None:
        """Have at least twice as much unread text, or all that there is."""
        parts = [self.text[self.at:]]
        size, wanted = len(parts[0]), 2 * len(parts[0])
        while not self.ended and size <= wanted:
            piece = next(self.pieces, None)
            self.ended = piece is None
            parts.append(piece or "")
            size += len(parts[-1])
        self.text, self.at = "".join(filter(None, parts)), 0

    def next(self) -> str:
        """The next character that is no blank, not yet read; empty at the end."""
        while True:
            self.at = _BLANKS.match(self.text, self.at).end()
            if self.at < len(self.text) or self.ended:
                return self.text[self.at:self.at + 1]
            self.more()

    def skip(self, character: str) -> None:
        if self.next() != character:
            raise ValueError(f"no {character}")
        self.at += 1

    def value(self) -> object:
        """Read one value. One that seems wrong, or ends where the text so far does, may go on in the next piece."""
        self.next()
        while True:
            try:
                value, end = _DECODER.raw_decode(self.text, self.at)
                if self.ended or end + len("e+0") < len(self.text):
                    self.at = end
                    return value
            except ValueError:
                if self.ended:
                    raise
            self.more()


def _items(text: _Text) -> Iterator[object]:
    """The items of the array that comes next, read one by one."""
    text.skip("[")
    more = text.next() != "]"
    while more:
        yield text.value()
        more = text.next() == ","
        if more:
            text.skip(",")
    text.skip("]")


def _value_of_object(text: _Text, collect: Callable[[Iterator[object]], object]) -> tuple[str | None, object]:
    """As ``read_body``, for an object. Of several ``value`` keys the last counts."""
    found = None, collect(iter(()))
    text.skip("{")
    more = text.next() != "}"
    while more:
        if text.next() != '"':
            raise ValueError("no key")
        key = text.value()
        text.skip(":")
        if key == "value" and text.next() == "[":
            found = None, collect(_items(text))
        else:
            value = text.value()
            if key == "value":
                found = "value_null" if value is None else "value_not_array", collect(iter(()))
        more = text.next() == ","
        if more:
            text.skip(",")
    text.skip("}")
    return found


def read_body(http_status: int | None, body: str | Iterable[str] | None,
              collect: Callable[[Iterator[object]], object] = list) -> tuple[str | None, object]:
    """Why a response is invalid, or None, and what ``collect`` makes of its records.

    The first reason that applies counts: status, blank, malformed, not_object, value_null,
    value_not_array. A response without a ``value`` key has no records. Text nested
    more deeply than Python can follow counts as malformed.

    The body may come in pieces. Records are read one by one, so only a few pieces and what
    ``collect`` keeps are held in memory. What it keeps counts only once the whole response has
    been read; an invalid one has no records."""
    reason = None
    if http_status != 200:
        reason = "status"
    elif body is None:
        reason = "blank"
    else:
        text = _Text([body] if isinstance(body, str) else body)
        try:
            while not text.ended and not text.text.strip(BLANKS):
                text.more()
            if not text.text.strip(BLANKS):
                reason = "blank"
            elif text.next() == "{":
                reason, found = _value_of_object(text, collect)
            else:
                text.value()
                reason = "not_object"
            if reason != "blank" and text.next():
                raise ValueError("no end")
            if reason is None:
                return None, found
        except (ValueError, RecursionError):
            reason = "malformed"
    return reason, collect(iter(()))


def as_text(value: object) -> str | None:
    """A value as text: strings without quotes, numbers as written, objects and arrays as JSON."""
    if value is None:
        return None
    text = value if isinstance(value, str) else _json(value)
    # A lone half of a surrogate pair has no UTF-8 form.
    return str(text) if text.isascii() else text.encode("utf-8", "replace").decode()


def _json(value: object) -> str:
    if isinstance(value, Number):
        return value
    if isinstance(value, dict):
        return "{" + ",".join(f"{_json(k)}:{_json(v)}" for k, v in value.items()) + "}"
    if isinstance(value, list):
        return "[" + ",".join(map(_json, value)) + "]"
    return json.dumps(value, ensure_ascii=False)
