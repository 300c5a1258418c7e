"""Named steps of a job that are built on first use and shared between its branches."""

from collections import defaultdict
from collections.abc import Callable, Collection
from functools import wraps
from threading import Lock

from pyspark.sql import DataFrame

from ledgerloom.sources.scratch import materialize


class Stages:
    """Base of a class with `stage` methods.

    A stage is a lazy plan unless it is named in `keep`. It is then computed once, on first use,
    and checkpointed. Keep the stages that several branches read; Spark would redo them for each.
    """

    def __init__(self, keep: Collection[str] = ()) -> None:
        unknown = [name for name in keep if not hasattr(type(self), name)]
        if unknown:
            raise ValueError(f"unknown stages: {', '.join(unknown)}")
        self._keep = frozenset(keep)
        self._built: dict[str, DataFrame] = {}
        self._locks: dict[str, Lock] = defaultdict(Lock)


def stage(build: Callable[..., DataFrame]) -> property:
    """Turn a method of `Stages` into a property that is built once, even by concurrent branches."""
    name = build.__name__

    @wraps(build)
    def built(self: Stages) -> DataFrame:
        with self._locks[name]:
            if name not in self._built:
                rows = build(self)
                self._built[name] = materialize(rows) if name in self._keep else rows
            return self._built[name]

    return property(built)
