"""Text documents represented as ordered rows, so they can be written without building one large string."""

from collections.abc import Sequence
from dataclasses import dataclass, replace
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from dockflow.operators.ranking import collect_ordered_arrays
from dockflow.runtime import materialize


class Block(NamedTuple):
    """A document section: the values of ``column`` joined by ``separator``, between ``opening`` and ``closing``."""

    column: str
    opening: str = ""
    separator: str = ""
    closing: str = ""


@dataclass(frozen=True)
class OrderedText:
    """One document per ``by`` group of ``rows``, made of consecutive ``blocks`` that are each sorted by ``order``.

    Block columns must not contain nulls.
    """

    rows: DataFrame
    by: Sequence[str]
    order: Sequence[str]
    blocks: Sequence[Block]

    @classmethod
    def whole(
        cls, df: DataFrame, by: Sequence[str], column: str = "document"
    ) -> "OrderedText":
        """Create an instance from documents small enough to fit in one row each."""
        return cls(df, by, (), [Block(column)])

    def stored(self) -> "OrderedText":
        return replace(self, rows=materialize(self.rows))

    def pieces(self) -> DataFrame:
        """Explode each row into one per block, with ``by``, ``order``, the ``block`` index and its text ``piece``."""
        values = F.array(*(F.col(block.column).cast("string") for block in self.blocks))
        return self.rows.select(
            *self.by, *self.order, F.posexplode(values).alias("block", "piece")
        )

    def assembled(self, count_col: str) -> DataFrame:
        """Return ``by``, the row count as ``count_col``, and each ``document`` concatenated in a single task."""
        arrays_df = collect_ordered_arrays(
            self.rows, self.by, self.order, [block.column for block in self.blocks]
        )
        block_exprs = (
            F.concat(
                F.lit(prefix),
                F.array_join(F.col(column).cast("array<string>"), separator),
                F.lit(suffix),
            )
            for column, prefix, separator, suffix in self.blocks
        )
        row_count = F.size(self.blocks[0].column).cast("bigint").alias(count_col)
        return arrays_df.select(
            *self.by, row_count, F.concat(*block_exprs).alias("document")
        )
