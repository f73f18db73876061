"""The catalogue of named jobs: name -> function of (spark, folder)."""

from __future__ import annotations

from collections.abc import Callable

from cardsentry.plans import jobs
from cardsentry.streaming import jobs as stream_jobs


def names() -> list[str]:
    """Every job name, batch and streaming."""
    return sorted(_jobs())


def job(name: str) -> Callable:
    """The job called ``name``."""
    found = _jobs().get(name)
    if found is None:
        raise KeyError(f"no job named {name!r}")
    return found


def _jobs() -> dict[str, Callable]:
    out = {}
    for module in (jobs, stream_jobs):
        for attr in dir(module):
            fn = getattr(module, attr)
            if callable(fn) and not attr.startswith("_") and getattr(fn, "__module__", "") == module.__name__:
                code = getattr(fn, "__code__", None)
                if code is not None and code.co_varnames[:2] == ("spark", "folder"):
                    out[attr] = fn
    return out
