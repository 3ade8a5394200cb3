"""The surrogate key sequence shared by all tables in a schema."""

from __future__ import annotations

from dataclasses import dataclass

from loadwright.errors import KeyRangeError

# Surrogate keys are positive 64-bit integers.
MIN_KEY = 1
MAX_KEY = 2**63 - 1


@dataclass
class KeyCounter:
    """Allocates keys in contiguous ranges so that tasks never request individual keys."""

    next_key: int = MIN_KEY

    def restart(self, start: int = MIN_KEY) -> None:
        """Restart the sequence so that `start` is the next key allocated."""
        if not MIN_KEY <= start <= MAX_KEY:
            raise KeyRangeError(
                f"cannot restart at {start}: keys run from {MIN_KEY} to {MAX_KEY}"
            )
        self.next_key = start

    def advance_past(self, key: int | None) -> None:
        """Ensure that future keys exceed `key`. None (the maximum of an empty table) is ignored."""
        if key is not None:
            self.next_key = max(self.next_key, key + 1)

    def take(self, count: int) -> int:
        """Allocate `count` consecutive keys and return the first."""
        first = self.next_key
        if first < MIN_KEY or first + count - 1 > MAX_KEY:
            raise KeyRangeError(
                f"{count} keys from {first} do not fit in {MIN_KEY} to {MAX_KEY}"
            )
        self.next_key += count
        return first
