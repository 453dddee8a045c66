"""Streaming parser for a JSON array of objects.

Spark's JSON reader sorts keys, coerces each column to a single type and accepts truncated files.
All three would alter the converted output, so this module uses the standard library decoder.
"""

import json
import re
from collections.abc import Iterator
from typing import Any, TextIO

READ_CHUNK_CHARS = 1 << 20
# The decoder reports a truncated number, literal or escape sequence at the start of the token,
# which is at most this many characters from the end of the buffer.
_MAX_TOKEN_LENGTH = 16
_NON_WHITESPACE = re.compile(r"[^ \t\r\n]")


def read_objects(
    text: TextIO, chunk_size: int = READ_CHUNK_CHARS
) -> Iterator[dict[str, Any]]:
    """Yield objects from a text stream that contains a single JSON array of objects.

    Raises `ValueError` during iteration, as soon as the input deviates from that format.
    """
    cursor = _Cursor(text, chunk_size)
    if not cursor.take("["):
        raise ValueError("not an array")
    if not cursor.take("]"):
        yield cursor.take_object()
        while cursor.take(","):
            yield cursor.take_object()
        if not cursor.take("]"):
            raise ValueError("the array doesn't end")
    if cursor.peek():
        raise ValueError("text follows the array")


class _Cursor:
    def __init__(self, text: TextIO, chunk_size: int):
        self._text = text
        self._step = chunk_size
        self._buffer = ""
        self._place = 0
        self._decoder = json.JSONDecoder(parse_constant=_reject_constant)

    def peek(self) -> str:
        """Return the next non-whitespace character without consuming it, or "" at EOF."""
        while not (match := _NON_WHITESPACE.search(self._buffer, self._place)):
            self._place = len(self._buffer)
            if not self._read_more():
                return ""
        self._place = match.start()
        return match[0]

    def take(self, token: str) -> bool:
        is_match = self.peek() == token
        self._place += is_match
        return is_match

    def take_object(self) -> dict[str, Any]:
        if self.peek() != "{":
            raise ValueError("not an object")
        while True:
            try:
                value, self._place = self._decoder.raw_decode(self._buffer, self._place)
                return value
            except json.JSONDecodeError as error:
                near_end = error.pos >= len(self._buffer) - _MAX_TOKEN_LENGTH
                if not (
                    (near_end or error.msg.startswith("Unterminated"))
                    and self._read_more()
                ):
                    raise

    def _read_more(self) -> bool:
        unconsumed = self._buffer[self._place :]
        chunk = self._text.read(max(self._step, len(unconsumed)))
        self._buffer, self._place = unconsumed + chunk, 0
        return bool(chunk)


def _reject_constant(constant: str) -> None:
    raise ValueError(f"{constant} is not JSON")
