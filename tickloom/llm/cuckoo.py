"""A cuckoo filter shard, based on Fan et al., "Cuckoo Filter: Practically Better Than Bloom" (CoNEXT 2014)."""

from collections.abc import Iterable

import numpy as np

_SLOTS_PER_BUCKET = 4
_MAX_EVICTIONS = 500
_MAX_INITIAL_LOAD_FACTOR = 0.7
_EMPTY_SLOT = 0
# Odd multiplier that hashes a fingerprint to the XOR offset between its two candidate buckets.
_HASH_MULTIPLIER = 0x5BD1E995


def split_digests(digests: Iterable[bytes]) -> np.ndarray:
    """Split each 16-byte digest into four integers. The first selects the shard, and the filter uses the next two."""
    return np.frombuffer(b"".join(digests), ">u4").reshape(-1, 4).astype(np.int64)


class CuckooFilter:
    """An approximate set of keys from :func:`split_digests`, with no false negatives and ~0.01% false positives."""

    def __init__(self, content: bytes):
        self._slots = np.frombuffer(content, "<u2").reshape(-1, _SLOTS_PER_BUCKET)

    @classmethod
    def holding(cls, keys: np.ndarray) -> "CuckooFilter":
        """Build a filter from distinct ``keys``, with spare capacity for later inserts."""
        n_buckets = (
            1
            << int(
                len(keys) / (_SLOTS_PER_BUCKET * _MAX_INITIAL_LOAD_FACTOR)
            ).bit_length()
        )
        while (
            cuckoo_filter := cls(bytes(2 * _SLOTS_PER_BUCKET * n_buckets)).inserting(
                keys
            )
        ) is None:
            n_buckets *= 2
        return cuckoo_filter

    def to_bytes(self) -> bytes:
        return self._slots.tobytes()

    def contains(self, keys: np.ndarray) -> np.ndarray:
        buckets, fingerprints = self._locate(keys)
        candidate_slots = np.hstack(
            [self._slots[buckets], self._slots[self._other(buckets, fingerprints)]]
        )
        return (candidate_slots == fingerprints[:, None]).any(axis=1)

    def inserting(self, keys: np.ndarray) -> "CuckooFilter | None":
        """Return a copy with ``keys`` inserted, or None if they do not fit. The keys must not already be present."""
        slots = self._slots.copy()
        rng = np.random.default_rng(0)
        buckets, fingerprints = self._locate(keys)
        for _ in range(_MAX_EVICTIONS):
            if not len(fingerprints):
                return CuckooFilter(slots.tobytes())
            # Insert one pending fingerprint per bucket, evicting an existing one if the bucket is full.
            targets, indices = np.unique(buckets, return_index=True)
            free = slots[targets] == _EMPTY_SLOT
            slot = np.where(
                free.any(axis=1),
                free.argmax(axis=1),
                rng.integers(_SLOTS_PER_BUCKET, size=len(targets)),
            )
            fingerprints[indices], slots[targets, slot] = (
                slots[targets, slot],
                fingerprints[indices],
            )
            buckets[indices] = self._other(targets, fingerprints[indices])
            buckets = buckets[fingerprints != _EMPTY_SLOT]
            fingerprints = fingerprints[fingerprints != _EMPTY_SLOT]
        return None

    def deleting(self, keys: np.ndarray) -> "CuckooFilter":
        """Return a copy without ``keys``. They must be present: deleting an absent key could remove a colliding one."""
        slots = self._slots.copy()
        buckets, fingerprints = self._locate(keys)
        for primary, alternate, fingerprint in zip(
            buckets, self._other(buckets, fingerprints), fingerprints
        ):
            bucket = (
                slots[primary] if fingerprint in slots[primary] else slots[alternate]
            )
            bucket[np.flatnonzero(bucket == fingerprint)[0]] = _EMPTY_SLOT
        return CuckooFilter(slots.tobytes())

    def _locate(self, keys: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        return keys[:, 1] % len(self._slots), keys[:, 2] % 0xFFFF + 1

    def _other(self, buckets: np.ndarray, fingerprints: np.ndarray) -> np.ndarray:
        return (buckets ^ (fingerprints * _HASH_MULTIPLIER >> 8)) % len(self._slots)
