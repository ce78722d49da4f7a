"""Executor-side streaming splitter for JSON arrays. Emits the raw text of each element for Spark to parse."""

import codecs
import json
import re
from collections.abc import Iterator
from typing import BinaryIO

from feedloom.sources.transfer import open_payload

READ_BYTES = 1 << 20

_WHITESPACE_PATTERN = re.compile(r"[ \t\n\r]*")
# A truncated number, literal (such as "-Infinity") or escape starts at most this far from the end of the buffer.
_MAX_PARTIAL_TOKEN_LENGTH = 16


class MalformedArrayError(Exception):
    """Raised when the input is not a JSON array or is truncated."""


class _StreamCursor:
    """Cursor over a UTF-8 stream. Buffers only the text from the current position to the end of the last read."""

    def __init__(self, stream: BinaryIO):
        self._stream = stream
        self._decoder = codecs.getincrementaldecoder("utf-8-sig")("replace")
        self._text, self._at = "", 0
        # Only value boundaries are needed, so skip number conversion.
        self._parser = json.JSONDecoder(parse_int=len, parse_float=len)

    def take(self, delimiters: str) -> str | None:
        """Skip whitespace, then consume and return the next character if it is in ``delimiters``, else None."""
        self._at = _WHITESPACE_PATTERN.match(self._text, self._at).end()
        while self._at == len(self._text) and self._read_on():
            self._at = _WHITESPACE_PATTERN.match(self._text).end()
        if not self._text.startswith(tuple(delimiters), self._at):
            return None
        self._at += 1
        return self._text[self._at - 1]

    def value(self) -> str:
        """Consume the next JSON value and return its raw text."""
        self.take("")
        while True:
            try:
                end = stop_pos = self._parser.raw_decode(self._text, self._at)[1]
            except json.JSONDecodeError as error:
                end, stop_pos = None, (
                    len(self._text)
                    if error.msg.startswith("Unterminated")
                    else error.pos
                )
            except RecursionError:
                raise MalformedArrayError from None
            if (
                stop_pos < len(self._text) - _MAX_PARTIAL_TOKEN_LENGTH
                or not self._read_on()
            ):
                break
        if end is None:
            raise MalformedArrayError
        start, self._at = self._at, end
        return self._text[start:end]

    def _read_on(self) -> bool:
        if chunk := self._stream.read(max(READ_BYTES, len(self._text) - self._at)):
            self._text, self._at = (
                self._text[self._at :] + self._decoder.decode(chunk),
                0,
            )
        return bool(chunk)


def iter_array_elements(stream: BinaryIO) -> Iterator[str]:
    """Yield the raw text of each element of the stream's leading array. Memory use scales with the largest element."""
    cursor = _StreamCursor(stream)
    if not cursor.take("["):
        raise MalformedArrayError
    delimiter = cursor.take("]") or ","
    while delimiter == ",":
        yield cursor.value()
        delimiter = cursor.take(",]")
    if not delimiter:
        raise MalformedArrayError


def split_page(row: dict) -> Iterator[dict]:
    """Yield each array element's index (``place``) and ``body``, then an empty row if the payload is malformed."""
    with open_payload(row) as stream:
        try:
            yield from (
                {"place": index, "body": body}
                for index, body in enumerate(iter_array_elements(stream))
            )
        except MalformedArrayError:
            yield {}
