"""What a Python worker keeps between tasks.

Workers serve many tasks, so tables and caches that take long to build are kept
for the next one. Only one such thing is kept at a time: when other work
begins, what the work before needed makes room.
"""

from __future__ import annotations

import ctypes
import sys
from collections.abc import Callable
from typing import Any

import pyarrow as pa

_kept: tuple[Any, Any] = (None, None)


def return_unused() -> None:
    """Give memory that was freed back to the system, which Arrow and the C library put off."""
    pa.default_memory_pool().release_unused()
    trim = getattr(ctypes.CDLL(None), "malloc_trim", None) if sys.platform == "linux" else None  # only the GNU library has it
    if trim is not None:
        trim(0)


def keep_nothing() -> None:
    """Make room for work that keeps nothing itself but needs memory."""
    global _kept
    _kept = (None, None)
    return_unused()


def keep_one(key: Any, make: Callable[[], Any]) -> Any:
    """What was made for this key, made anew if something else was kept since."""
    global _kept
    if _kept[0] != key:
        keep_nothing()  # free the old before making the new
        _kept = (key, make())
    return _kept[1]
