"""A logical table whose columns are owned by different parties."""

from __future__ import annotations

from dataclasses import dataclass, field

from pyspark.sql import DataFrame


@dataclass
class PartyFrame:
    """One wide DataFrame, its key columns and the owner of every non-key column.

    Key columns are shared by all parties and appear once. ``owners`` maps a column name to
    the party that holds it; operators that rewrite a column keep its owner.
    """

    df: DataFrame
    keys: list[str]
    owners: dict[str, str] = field(default_factory=dict)

    @property
    def parties(self) -> list[str]:
        seen: list[str] = []
        for p in self.owners.values():
            if p not in seen:
                seen.append(p)
        return seen

    def columns_of(self, party: str) -> list[str]:
        return [c for c in self.df.columns if self.owners.get(c) == party]

    def owner(self, column: str) -> str:
        if column not in self.owners:
            raise ValueError(f"column {column!r} has no owner in this table")
        return self.owners[column]

    def with_df(self, df: DataFrame, owners: dict[str, str] | None = None) -> "PartyFrame":
        """Same keys, new data; ``owners`` replaces the ownership map when given."""
        return PartyFrame(df, list(self.keys), dict(self.owners if owners is None else owners))

    def party_view(self, party: str) -> DataFrame:
        """The key plus the columns ``party`` owns, in table order."""
        return self.df.select(*self.keys, *self.columns_of(party))
