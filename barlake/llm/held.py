"""One prepared model for each worker process.

Spark reuses Python workers for later tasks and stages. A tokenizer's tables or a language's
automata are worth keeping from task to task, but not while another stage works with its own.
"""

from __future__ import annotations

from collections.abc import Callable, Hashable
from typing import TypeVar

import pyarrow as pa

T = TypeVar("T")
_kept: dict[tuple, object] = {}


def held(make: Callable[..., T], *arguments: Hashable) -> T:
    """What `make` returns for these arguments, kept until this process asks for something else."""
    key = (make.__module__, make.__qualname__, arguments)
    if key not in _kept:
        _kept.clear()
        pa.default_memory_pool().release_unused()
        _kept[key] = make(*arguments)
    return _kept[key]
