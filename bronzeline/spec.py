"""Table specs: what a source table is called, where its bronze copy lives and how it is keyed."""

from __future__ import annotations

from dataclasses import dataclass, field

from bronzeline.functions.temporal import DEFAULT_SOURCE_ZONE

BRONZE_SUFFIX = "_bronze"


def bronze_name(source_name: str) -> str:
    """``db.table`` (or ``catalog.db.table``) to ``<db lower>_bronze.<table lower>``."""
    parts = [p for p in source_name.strip().split(".") if p]
    if len(parts) < 2:
        raise ValueError(f"source name {source_name!r} is not schema.table")
    db, table = parts[-2], parts[-1]
    return f"{db.lower()}{BRONZE_SUFFIX}.{table.lower()}"


def split_topic(topic: str) -> tuple[str, str, str]:
    """``<prefix>.<database>.<table>`` to its three parts (the prefix may hold dots)."""
    prefix, db, table = topic.rsplit(".", 2)
    return prefix, db, table


@dataclass(frozen=True)
class TableSpec:
    """One replicated table.

    ``keys`` is the ordered primary key (constraint order, case kept); empty
    for tables without a key.  ``topic`` is the change topic carrying its
    changes; ``zone`` the wall-clock zone of the source database.  ``bronze``
    names the bronze table where the source name doesn't.
    """

    source: str
    keys: tuple[str, ...] = ()
    topic: str | None = None
    zone: str = DEFAULT_SOURCE_ZONE
    properties: dict = field(default_factory=dict, hash=False, compare=False)
    bronze: str | None = None

    @property
    def target(self) -> str:
        return self.bronze or bronze_name(self.source)

    @property
    def table_name(self) -> str:
        return self.source.split(".")[-1]

    @property
    def keyed(self) -> bool:
        return bool(self.keys)
