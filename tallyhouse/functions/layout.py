"""Arithmetic mappings between the sequential, 1-based ids of a parent table and a child table.

When children are assigned by one of these strategies, parent and child ids can be computed without a join.
"""

from dataclasses import dataclass

from pyspark.sql import Column
from pyspark.sql.functions import call_function, lit, pmod

from tallyhouse.functions.columns import ColumnOrName, as_column


@dataclass(frozen=True)
class RoundRobinAssignment:
    """Assigns children to parents in round-robin order: 1, 2, 3, 1, 2, 3, ..."""

    parents: int

    def parent_of(self, child_id: ColumnOrName) -> Column:
        return pmod(as_column(child_id) - 1, self.parents) + 1

    def child_of(self, parent_id: ColumnOrName, index: Column) -> Column:
        """Return the id of the parent's child at the 0-based ``index``."""
        return as_column(parent_id) + index * self.parents


@dataclass(frozen=True)
class BlockAssignment:
    """Assigns ``size`` consecutive children to each parent: 1, 1, 2, 2, 3, 3, ..."""

    size: int

    def parent_of(self, child_id: ColumnOrName) -> Column:
        return call_function("div", as_column(child_id) - 1, lit(self.size)) + 1

    def child_of(self, parent_id: ColumnOrName, index: Column) -> Column:
        """Return the id of the parent's child at the 0-based ``index``."""
        return (as_column(parent_id) - 1) * self.size + index + 1

    def index_of(self, child_id: ColumnOrName) -> Column:
        """Return the child's 0-based index within its parent."""
        return pmod(as_column(child_id) - 1, self.size)
