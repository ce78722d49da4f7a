"""Binary file format for token shards. All numbers are little-endian.

=========  ==========================================================================================
header     ``FLTK``, version (u32), start offset, document count, token count (u64 each), body CRC-32 (u32)
documents  per document: ``doc_id`` (i64), null flag for ``doc_id`` (u8), token count (u32)
control    Stream VByte control bytes: two bits per token
data       Stream VByte data bytes: the corpus-wide frequency rank of each token
=========  ==========================================================================================
"""

import struct
import zlib
from typing import NamedTuple

import numpy as np

from feedloom.llm import stream_vbyte

DOCUMENT_DTYPE = np.dtype([("doc_id", "<i8"), ("unnamed", "?"), ("n_tokens", "<u4")])
_HEADER_FORMAT = "<4sIQQQI"
_MAGIC, _VERSION = b"FLTK", 1


class Shard(NamedTuple):
    start: int
    documents: np.ndarray
    ranks: np.ndarray


def pack_shard(shard: Shard) -> bytes:
    body = b"".join(
        section.tobytes()
        for section in (shard.documents, *stream_vbyte.encode(shard.ranks))
    )
    header_fields = shard.start, len(shard.documents), len(shard.ranks)
    return (
        struct.pack(_HEADER_FORMAT, _MAGIC, _VERSION, *header_fields, zlib.crc32(body))
        + body
    )


def unpack_shard(content: bytes) -> Shard:
    """Deserialize a shard. Raise ``ValueError`` if the content is truncated, corrupt or in an unsupported format."""
    if len(content) < struct.calcsize(_HEADER_FORMAT):
        raise ValueError("The file is too short for a token shard.")
    magic, version, start, n_documents, n_tokens, checksum = struct.unpack_from(
        _HEADER_FORMAT, content
    )
    body = np.frombuffer(content, np.uint8, offset=struct.calcsize(_HEADER_FORMAT))
    if (magic, version, checksum) != (_MAGIC, _VERSION, zlib.crc32(body)):
        raise ValueError(
            "The file is no token shard of this version, or it is damaged."
        )
    control_offset = n_documents * DOCUMENT_DTYPE.itemsize
    documents, control, data = np.split(
        body, [control_offset, control_offset + stream_vbyte.control_size(n_tokens)]
    )
    return Shard(
        start,
        documents.view(DOCUMENT_DTYPE),
        stream_vbyte.decode(control, data, n_tokens),
    )
