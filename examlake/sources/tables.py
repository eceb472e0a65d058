"""A mapping of named tables that are opened or planned lazily, on first access."""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator, Mapping
from functools import partial
from threading import Lock

from pyspark.sql import DataFrame

Tables = Mapping[str, DataFrame]


class MissingTableError(KeyError):
    """Raised when a required table is missing from a job's input."""


class LazyTables(Mapping[str, DataFrame]):
    """A thread-safe mapping of names to tables that loads each table at most once."""

    def __init__(self, loaders: Mapping[str, Callable[[], DataFrame]]) -> None:
        self._makers = dict(loaders)
        self._locks = {name: Lock() for name in loaders}
        self._made: dict[str, DataFrame] = {}

    @classmethod
    def of(cls, names: Iterable[str], loader: Callable[[str], DataFrame]) -> LazyTables:
        """Create a mapping that loads each table by calling `loader` with its name."""
        return cls({name: partial(loader, name) for name in names})

    def __getitem__(self, name: str) -> DataFrame:
        if name not in self:
            raise MissingTableError(
                f"No table {name!r} among: {', '.join(self) or 'no tables'}"
            )
        with self._locks[name]:
            if name not in self._made:
                self._made[name] = self._makers[name]()
            return self._made[name]

    def __contains__(self, name: object) -> bool:
        return name in self._makers

    def __iter__(self) -> Iterator[str]:
        return iter(self._makers)

    def __len__(self) -> int:
        return len(self._makers)
