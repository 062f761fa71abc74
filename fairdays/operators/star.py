"""Star schema operators: insert-only dimensions, and facts that reference them by surrogate key."""

from __future__ import annotations

from collections.abc import Container, Mapping
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col
from pyspark.sql.types import StructType

from fairdays import schemas
from fairdays.operators.joins import null_safe_join, salted_join
from fairdays.operators.ordering import with_global_row_number
from fairdays.operators.scoring import calendar_columns


@dataclass(frozen=True)
class Dimension:
    """A dimension table that maps a history column (``natural_key``) to surrogate keys."""

    name: str
    schema: StructType
    id: str
    member: str
    natural_key: str

    def unseen(self, dim_df: DataFrame, source_df: DataFrame) -> DataFrame:
        """Return the distinct natural keys in ``source_df`` missing from ``dim_df``, including null."""
        incoming = source_df.select(col(self.natural_key).alias(self.member)).distinct()
        return null_safe_join(incoming, dim_df, [self.member], "left").filter(
            f"{self.id} IS NULL"
        )

    def greatest_id(self, dim_df: DataFrame) -> int:
        """Return the highest surrogate key, or 0 if the dimension is empty."""
        return dim_df.agg(F.max(self.id)).first()[0] or 0

    def numbered(self, new_members: DataFrame, max_id: int, max_rows: int) -> DataFrame:
        """Assign consecutive ids after ``max_id`` in member order, so reruns are deterministic."""
        return with_global_row_number(
            new_members.select(self.member),
            [self.member],
            self.id,
            max_id + 1,
            max_rows,
        )

    def with_attributes(self, members: DataFrame) -> DataFrame:
        """Add derived attribute columns. Only the date dimension has any."""
        if self.schema[self.member].dataType != schemas.TIMESTAMP:
            return members
        return members.withColumns(calendar_columns(col(self.member)))


CITY = Dimension("dim_city", schemas.DIM_CITY, "city_id", "city_name", "city")
DATE = Dimension("dim_date", schemas.DIM_DATE, "date_id", "full_date", "observed_at")
CONDITIONS = Dimension(
    "dim_conditions",
    schemas.DIM_CONDITIONS,
    "condition_id",
    "condition_name",
    "conditions",
)
DIMENSIONS = (CITY, DATE, CONDITIONS)


def with_dimension_ids(
    history: DataFrame,
    dim_dfs: Mapping[Dimension, DataFrame],
    salted_dims: Container[Dimension] = (),
) -> DataFrame:
    """Add each dimension's surrogate key to history rows. Extend the dimensions before calling.

    The city and conditions dimensions grow with the data, so ``Warehouse.members`` checks their
    size before allowing a broadcast. Larger dimensions use a shuffle join; list those that may
    have skewed keys in ``salted_dims``.
    """
    for dimension, dim_df in dim_dfs.items():
        join_keys = [dimension.natural_key]
        id_lookup = dim_df.select(dimension.id, col(dimension.member).alias(*join_keys))
        if dimension in salted_dims:
            history = salted_join(
                history, id_lookup, join_keys, schemas.HISTORY_KEY, "left"
            )
        else:
            history = null_safe_join(history, id_lookup, join_keys, "left")
    return history


def join_dimensions(
    facts: DataFrame,
    dim_dfs: Mapping[Dimension, DataFrame],
    salted_dims: Container[Dimension] = (),
) -> DataFrame:
    """Join facts to their dimensions, renaming member columns to match the history schema."""
    for dimension, dim_df in dim_dfs.items():
        renamed = dim_df.withColumnRenamed(dimension.member, dimension.natural_key)
        if dimension in salted_dims:
            facts = salted_join(facts, renamed, [dimension.id], schemas.FACT_KEY)
        else:
            facts = facts.join(renamed, dimension.id)
    return facts


def find_orphaned_ids(
    facts: DataFrame, dim_dfs: Mapping[Dimension, DataFrame]
) -> DataFrame:
    """Return the foreign keys missing from their dimension, each with a ``count`` of facts."""
    id_cols = [dimension.id for dimension in dim_dfs]
    fact_ids = (
        facts.unpivot([], id_cols, "id_name", "id").groupBy("id_name", "id").count()
    )
    for dimension, dim_df in dim_dfs.items():
        dim_ids = dim_df.unpivot([], [dimension.id], "id_name", "id")
        fact_ids = fact_ids.join(dim_ids, ["id_name", "id"], "left_anti")
    return fact_ids
