"""Reference data for the classification rules: code sets, name substrings and labels."""

from collections.abc import Mapping
from dataclasses import dataclass
from typing import Self

from pyspark.sql import DataFrame


@dataclass(frozen=True)
class CodeLists:
    """Manually maintained lookups, keyed by list name, that map codes to optional labels."""

    lists: Mapping[str, Mapping[str, str | None]]

    @classmethod
    def load(cls, df: DataFrame) -> Self:
        """Collect the lists to the driver. They are configuration and do not grow with the data."""
        rows = df.select("list_name", "code", "meaning").collect()
        lists: dict[str, dict[str, str | None]] = {}
        for list_name, code, label in sorted(rows, key=lambda row: row[:2]):
            lists.setdefault(list_name, {})[code] = label
        return cls(lists)

    def codes(self, list_name: str) -> list[str]:
        """Return the codes in a list, or an empty list if it does not exist."""
        return list(self.meanings(list_name))

    def meanings(self, list_name: str) -> Mapping[str, str | None]:
        """Return the code-to-label mapping for a list."""
        return self.lists.get(list_name, {})
