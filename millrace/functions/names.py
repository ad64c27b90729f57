"""Column references that are safe for names with dots, spaces or backticks."""

from collections.abc import Collection

from pyspark.sql import Column
from pyspark.sql import functions as F

ColumnOrName = Column | str


def quoted(name: str) -> str:
    """Quote a name as a SQL identifier, so that ``id.orig_h`` is not parsed as a struct field."""
    return "`" + name.replace("`", "``") + "`"


def column(value: ColumnOrName) -> Column:
    """Return the top-level column with exactly this name. A ``Column`` is returned unchanged."""
    return F.expr(quoted(value)) if isinstance(value, str) else value


def disambiguate_names(names: Collection[str]) -> list[str]:
    """Add numeric suffixes to names that collide because Spark is case-insensitive: ``vlan``, ``VLAN_2``."""
    original_names = {name.lower() for name in names}
    used_names = set()
    renames = {}
    for name in sorted(names, reverse=True):
        candidate, suffix = name, 1
        while candidate.lower() in used_names or (
            suffix > 1 and candidate.lower() in original_names
        ):
            suffix += 1
            candidate = f"{name}_{suffix}"
        used_names.add(candidate.lower())
        renames[name] = candidate
    return [renames[name] for name in names]
