"""Stream VByte codec: encodes 32-bit integers in one to four bytes each (Lemire, Kurz and Rupp, 2018).

Lengths are stored separately from the data in *control* bytes, at two bits per value. The decoder uses each control
byte to index a 256-row lookup table and get the offsets of four values, without branching on any data byte.
"""

import numpy as np

# Temporary arrays are about ten times the size of the values. Must be a multiple of four so that batches do not share
# a control byte.
_VALUE_BATCH_SIZE = 1 << 16

_SLOTS = np.arange(4, dtype=np.uint8)
_LENGTHS = (np.arange(256, dtype=np.uint8)[:, None] >> 2 * _SLOTS & 3) + 1
_MASKS = ((1 << 8 * _LENGTHS.astype(np.int64)) - 1).astype(np.uint32)
_OFFSETS = np.cumsum(_LENGTHS, axis=1, dtype=np.uint8) - _LENGTHS
_TOTAL_LENGTHS = _LENGTHS.sum(axis=1, dtype=np.int64)
_USED_BYTE_MASK = (_SLOTS < _LENGTHS[:, :, None]).reshape(256, 16)


def control_size(n_values: int) -> int:
    return -(-n_values // 4)


def encode(values: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Encode unsigned 32-bit values as control bytes and little-endian data bytes."""
    batch_starts = range(0, len(values) or 1, _VALUE_BATCH_SIZE)
    control, data = zip(
        *(
            _encode_block(values[start : start + _VALUE_BATCH_SIZE])
            for start in batch_starts
        )
    )
    return np.concatenate(control), np.concatenate(data)


def decode(control: np.ndarray, data: np.ndarray, n_values: int) -> np.ndarray:
    """Decode ``n_values`` values. Raises ``ValueError`` if the data length does not match the control bytes."""
    if len(control) != control_size(n_values) or _TOTAL_LENGTHS[control].sum() - (
        -n_values % 4
    ) != len(data):
        raise ValueError("The control bytes do not match the data.")
    padded = np.concatenate([data, np.zeros(7, np.uint8)])
    unaligned_words = np.ndarray(len(padded) - 3, "<u4", padded, strides=(1,))
    values = np.empty((len(control), 4), np.uint32)
    bytes_read = 0
    for start in range(0, len(control), _VALUE_BATCH_SIZE // 4):
        control_batch = control[start : start + _VALUE_BATCH_SIZE // 4]
        group_lengths = _TOTAL_LENGTHS.take(control_batch)
        byte_offsets = (bytes_read + np.cumsum(group_lengths) - group_lengths)[
            :, None
        ] + _OFFSETS.take(control_batch, axis=0)
        values[start : start + len(control_batch)] = unaligned_words[
            byte_offsets
        ] & _MASKS.take(control_batch, axis=0)
        bytes_read += group_lengths.sum()
    return values.ravel()[:n_values]


def _encode_block(values: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    values = np.ascontiguousarray(values, "<u4")
    length_codes = np.zeros(4 * control_size(len(values)), np.uint8)
    for n_bytes in (1, 2, 3):
        length_codes[: len(values)] += values >= 1 << 8 * n_bytes
    control = (
        length_codes[0::4]
        | length_codes[1::4] << 2
        | length_codes[2::4] << 4
        | length_codes[3::4] << 6
    )
    byte_mask = _USED_BYTE_MASK.take(control, axis=0).ravel()[: 4 * len(values)]
    return control, values.view(np.uint8).compress(byte_mask)
