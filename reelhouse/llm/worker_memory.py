"""Large objects that a Python worker keeps from task to task, one at a time.

Spark reuses its Python workers, so what one operator keeps would stay in memory while
others run. Here an object stays until another one is asked for.
"""

from __future__ import annotations

from collections.abc import Callable

_held: dict = {}


def held(build: Callable, *key):
    """What `build(*key)` gives, built once as long as nothing else is asked for."""
    if (build, key) not in _held:
        release()
        _held[build, key] = build(*key)
    return _held[build, key]


def release() -> None:
    """Let go of what is held. Operators that keep nothing call it before they start."""
    _held.clear()
