"""Executor-side helper that decompresses an archive and splits its CSV files into blocks of records.

Decompressing a member is the only sequential step in reading a feed. The zip's central directory holds each member's
offset, so different tasks can read different members. Spark splits, names and cleans the fields, from blocks that any
task can process. Each member is streamed once, so memory use does not grow with its size.
"""

import codecs
import hashlib
import re
import unicodedata
import uuid
import zipfile
from collections import Counter
from collections.abc import Callable, Collection, Generator, Iterator
from functools import partial
from itertools import chain, islice
from typing import BinaryIO

import pyarrow.compute as pc

from feedloom.sources.transfer import SourceReadError, open_payload

# Maps misspelled file names to their table. An alias applies only when the correctly named file is missing.
TABLE_ALIASES = {"calendars": "calendar"}

DUPLICATE_COLUMN_ERROR = "repeated column name"

# Members share a split, and therefore a task, as long as their total uncompressed size is within this limit.
SPLIT_BYTES = 32 << 20
RECORDS_PER_BLOCK = 500
READ_BYTES = 1 << 22
# Before buffering more than this many characters of one record, look ahead to check that the record terminates.
LOOK_AHEAD_FROM = 1 << 24

# A field is zero or more quoted segments followed by unquoted text. A quote in unquoted text is a literal character.
FIELD_REGEX = r'(?:"[^"]*+")*+(?:[^",\r\n][^,\r\n]*+)?'
_RECORD_REGEX = f"{FIELD_REGEX}(?:,{FIELD_REGEX})*+"
_RECORD_PATTERN = re.compile(_RECORD_REGEX)
_RECORD_OR_REMAINDER_PATTERN = re.compile(rf"({_RECORD_REGEX})[\r\n]+|(.+)", re.DOTALL)
_ANCHORED_RECORD_REGEX = f"^{_RECORD_REGEX}$".replace(
    "*+", "*"
)  # For Arrow, whose regex engine never backtracks.


class UnclosedQuoteError(Exception):
    """Raised when a CSV file ends inside a quoted field."""


def clean_header(name: str) -> str:
    """Normalize a column name to unaccented snake case: " Libellé (fr)" becomes "libelle_fr"."""
    base_chars = [
        char
        for char in unicodedata.normalize("NFKD", name)
        if unicodedata.category(char)[0] != "M"
    ]
    return "_".join(re.findall("[a-z0-9]+", "".join(base_chars).lower())) or "col"


def _split_complete_records(text: str, quoting: bool) -> tuple[list[str], str]:
    """Return the complete, non-empty records at the start of ``text`` and the unparsed remainder."""
    text = text if quoting else text.replace('"', "")
    *lines, remainder = text.replace("\r", "\n").split("\n")
    # Each line is a record unless a value contains a line break, which is rare and much faster to rule out than parse.
    if (
        '"' in text
        and lines
        and not pc.all(pc.match_substring_regex(lines, _ANCHORED_RECORD_REGEX)).as_py()
    ):
        matches = _RECORD_OR_REMAINDER_PATTERN.findall(text)
        lines = [record for record, _ in matches]
        remainder = matches[-1][1]
    return list(filter(None, lines)), remainder


def _is_record_terminated(text: str, stream: BinaryIO) -> bool:
    """Return whether the record that starts with ``text`` and continues in ``stream`` closes all its quotes.

    Only a prefix that encodes the parser state is kept between chunks: inside quotes, in unquoted text, or at a
    position where a quote may open.
    """
    while True:
        end = _RECORD_PATTERN.match(text).end()
        in_quotes = text[end : end + 1] == '"'
        if end < len(text) and not in_quotes:
            return True
        if not (chunk := stream.read(READ_BYTES)):
            return not in_quotes
        state_prefix = (
            '"' if in_quotes else "x" if _RECORD_PATTERN.fullmatch(text + '"') else ""
        )
        text = state_prefix + chunk.decode("latin-1")


def read_records(
    open_file: Callable[[], BinaryIO], quoting: bool = True, digest=None
) -> Iterator[list[str]]:
    """Yield a CSV file's records in batches of any size, header first. Invalid UTF-8 is replaced with U+FFFD.

    The file is always read to the end, because that is when the zip checksum is verified.
    """
    decoder = codecs.getincrementaldecoder("utf-8-sig")("replace")
    remainder = ""
    unterminated = False
    lookahead_offset = 0
    with open_file() as stream:
        while chunk := stream.read(
            READ_BYTES if unterminated else max(READ_BYTES, len(remainder))
        ):
            if unterminated:
                continue
            if digest:
                digest.update(chunk)
            records, remainder = _split_complete_records(
                remainder + decoder.decode(chunk), quoting
            )
            yield records
            if len(remainder) >= LOOK_AHEAD_FROM and stream.tell() > lookahead_offset:
                with open_file() as lookahead:
                    lookahead.seek(stream.tell() - len(decoder.getstate()[0]))
                    unterminated, lookahead_offset = (
                        not _is_record_terminated(remainder, lookahead),
                        lookahead.tell(),
                    )
    records, remainder = _split_complete_records(
        remainder + decoder.decode(b"", final=True) + "\n", quoting
    )
    if remainder or unterminated:
        raise UnclosedQuoteError
    yield records


def _find_table_entries(
    archive: zipfile.ZipFile, wanted: Collection[str] | None
) -> dict[str, zipfile.ZipInfo]:
    """Return the first ``<name>.txt`` entry, at any depth, for each table in ``wanted`` and each of its aliases."""
    entries = {}
    for entry in archive.infolist():
        name, _, extension = entry.filename.rpartition("/")[2].rpartition(".")
        if (
            wanted is None or TABLE_ALIASES.get(name, name) in wanted
        ) and extension == "txt":
            entries.setdefault(name, entry)
    if not entries:
        raise zipfile.BadZipFile("no timetable file")
    return entries


def plan_splits(
    row: dict, wanted: Collection[str] | None, split_bytes: int
) -> Iterator[dict]:
    """Bin-pack an archive's tables into splits for ``unpack``, using the sizes in its central directory.

    Nothing is decompressed. A table shares a split with its aliases. An archive that cannot be opened yields a single
    split, whose task then reports the error.
    """
    table_sizes = Counter()
    with open_payload(row) as source:
        try:
            for name, entry in _find_table_entries(
                zipfile.ZipFile(source), wanted
            ).items():
                table_sizes[TABLE_ALIASES.get(name, name)] += entry.file_size
        except (SourceReadError, MemoryError):
            raise
        except Exception:
            yield {"split": None}
    splits, remaining_bytes = [], -1
    for table, size in table_sizes.most_common():
        if size > remaining_bytes:
            splits.append([])
            remaining_bytes = split_bytes
        splits[-1].append(table)
        remaining_bytes -= size
    yield from ({"split": split} for split in splits)


class _ArchiveScanner:
    """Single-pass archive reader. Its methods are generators that yield record blocks and return member metadata."""

    def __init__(self, tables: Collection[str], retry_unquoted: bool, digests: bool):
        self._tables = tables
        self._retry_unquoted = retry_unquoted
        self._digests = digests
        self.readings: list[str] = []

    def members(
        self, archive: zipfile.ZipFile, wanted: Collection[str] | None
    ) -> Generator[dict, None, list[dict]]:
        members = {}
        for name, entry in _find_table_entries(archive, wanted).items():
            metadata = yield from self._member(
                partial(archive.open, entry), TABLE_ALIASES.get(name, name)
            )
            members[name] = {
                "table_name": name,
                "member_path": entry.filename,
                **metadata,
            }
        readable = {name for name, member in members.items() if "error" not in member}
        for alias in readable & TABLE_ALIASES.keys():
            table = TABLE_ALIASES[alias]
            members[alias] |= (
                {"error": f"ignored for {table}.txt"}
                if table in readable
                else {"table_name": table}
            )
        return list(members.values())

    def _member(
        self, open_file: Callable[[], BinaryIO], table: str
    ) -> Generator[dict, None, dict]:
        try:
            return (yield from self._reading(open_file, table, quoting=True))
        except UnclosedQuoteError:
            if not self._retry_unquoted:
                return {"error": "unclosed quote"}
        return (yield from self._reading(open_file, table, quoting=False))

    def _reading(
        self, open_file: Callable[[], BinaryIO], table: str, quoting: bool
    ) -> Generator[dict, None, dict]:
        digest = hashlib.sha256() if self._digests else None
        records = chain.from_iterable(read_records(open_file, quoting, digest))
        if (header := next(records, None)) is None:
            return {"error": "no header"}
        column_names = [
            clean_header(name) for name in re.findall(f"({FIELD_REGEX}),", header + ",")
        ]
        metadata = {"reading": uuid.uuid4().hex, "column_names": column_names}
        self.readings.append(metadata["reading"])
        has_duplicate_columns = len(set(column_names)) < len(column_names)
        n_rows = 0
        while block := list(islice(records, RECORDS_PER_BLOCK)):
            if table in self._tables and not has_duplicate_columns:
                yield metadata | {
                    "table_name": table,
                    "first_line": n_rows + 1,
                    "records": block,
                }
            n_rows += len(block)
        if has_duplicate_columns:
            return {"error": DUPLICATE_COLUMN_ERROR}
        return metadata | {"n_rows": n_rows, "digest": digest and digest.hexdigest()}


def unpack(
    row: dict,
    wanted: Collection[str] | None,
    tables: Collection[str],
    retry_unquoted: bool = False,
    digests: bool = False,
) -> Iterator[dict]:
    """Yield the record blocks of the archive members listed in ``tables``, followed by the archive's inventory row.

    A file may turn out to be corrupt after some of its blocks have been emitted. Each block therefore carries the ID of
    its read attempt in ``reading``, and the inventory lists all attempts in ``readings`` along with the successful one
    for each readable member. If the row has a ``split``, only the tables in that split are scanned.
    """
    scanner = _ArchiveScanner(tables, retry_unquoted, digests)
    with open_payload(row) as source:
        try:
            members = yield from scanner.members(
                zipfile.ZipFile(source), row.get("split") or wanted
            )
        except (SourceReadError, MemoryError):
            raise
        except (
            Exception
        ) as error:  # Corrupt data can raise almost any exception type, depending on the codec.
            yield {
                "error": f"{type(error).__name__}: {error}",
                "readings": scanner.readings,
            }
            return
    headers = [
        (member["table_name"], member["column_names"])
        for member in members
        if "error" not in member
    ]
    yield {"members": members, "headers": headers, "readings": scanner.readings}
