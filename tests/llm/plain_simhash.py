"""Brute-force SimHash fingerprinting and clustering, used as a reference for the indexed implementation."""

import re
from random import Random

from xxhash import xxh64_intdigest

from tests.plain_network import components


def signed(bits: int) -> int:
    return bits - (bits >> 63 << 64)


def reference_fingerprint(text: str | None) -> int:
    words = re.findall(
        r"[^\x20\x09-\x0D]+",
        re.sub("[A-Z]", lambda match: match[0].lower(), text or ""),
    )
    shingles = (
        [" ".join(words[i : i + 4]) for i in range(max(len(words) - 3, 1))]
        if words
        else []
    )
    hash_bits = [
        f"{xxh64_intdigest(shingle.encode(), 42):064b}" for shingle in shingles
    ]
    return int(
        "0"
        + "".join(
            "01"[2 * column.count("1") > len(hash_bits)] for column in zip(*hash_bits)
        ),
        2,
    )


def reference_clusters(rows: list[tuple]) -> list[tuple]:
    fingerprints = [(doc_id, reference_fingerprint(text)) for doc_id, text in rows]
    distinct = {bits for _, bits in fingerprints}
    roots = components(
        [(a, b) for a in distinct for b in distinct if (a ^ b).bit_count() <= 4]
    )
    ids_by_component = {component: [] for component in roots.values()}
    for doc_id, bits in fingerprints:
        ids_by_component[roots[bits]] += [doc_id] * (doc_id is not None)
    return [
        (doc_id, f"{bits:016x}", min(ids_by_component[roots[bits]], default=None))
        for doc_id, bits in fingerprints
    ]


def flip_random_bits(rng: Random, bits: int, n_flips: int, positions=range(64)) -> int:
    return bits ^ sum(1 << bit for bit in rng.sample(positions, n_flips))
