"""What text operators keep in a Python worker between batches."""

from __future__ import annotations

from collections.abc import Callable
from typing import TypeVar

Kept = TypeVar("Kept")

_kept: dict[tuple, object] = {}


def kept_in_worker(key: tuple, make: Callable[[], Kept]) -> Kept:
    """The object made for ``key``; it replaces what any other operator has kept.

    Spark hands its Python workers on to later stages, so the vocabularies and
    caches of several operators would otherwise add up in one process.
    """
    if key not in _kept:
        _kept.clear()
        _kept[key] = make()
    return _kept[key]
