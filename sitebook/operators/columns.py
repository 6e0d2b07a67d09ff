"""Column helpers for handling schema drift between file deliveries.

Column names are matched case-sensitively, because Spark's ``drop`` and ``withColumnRenamed``
are case-insensitive and would also match ``X`` when given ``x``.
"""

from collections.abc import Iterable, Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, lit


def literal_column(name: str) -> Column:
    """Return a quoted column reference, so the name may contain dots or backticks."""
    return col("`" + name.replace("`", "``") + "`")


def require_columns(
    df: DataFrame, required_cols: Iterable[str], table_name: str
) -> DataFrame:
    """Fail fast with a ``ValueError`` if any required column is missing."""
    missing_cols = [name for name in required_cols if name not in df.columns]
    if missing_cols:
        raise ValueError(
            f"{table_name} lacks the required columns: {', '.join(missing_cols)}"
        )
    return df


def resolve_columns(df: DataFrame, column_types: Mapping[str, str]) -> DataFrame:
    """Select and cast columns to the given names and types, skipping missing ones.

    Each name is matched exactly first, then in lower case, then in upper case.
    """
    resolved_cols = []
    for name, data_type in column_types.items():
        matches = [
            variant
            for variant in (name, name.lower(), name.upper())
            if variant in df.columns
        ]
        if matches:
            resolved_cols.append(literal_column(matches[0]).cast(data_type).alias(name))
    return df.select(*resolved_cols)


def ensure_columns(df: DataFrame, column_types: Mapping[str, str]) -> DataFrame:
    """Add any missing columns as typed nulls."""
    missing_cols = {
        name: data_type
        for name, data_type in column_types.items()
        if name not in df.columns
    }
    return df.select(
        "*",
        *(
            lit(None).cast(data_type).alias(name)
            for name, data_type in missing_cols.items()
        ),
    )


def rename_existing_columns(df: DataFrame, rename_map: Mapping[str, str]) -> DataFrame:
    """Rename the given columns if present, raising ``ValueError`` if a new name already exists."""
    for old_name, new_name in rename_map.items():
        if old_name in df.columns and new_name in df.columns:
            raise ValueError(
                f"cannot rename {old_name}: the table already has {new_name}"
            )
    return df.toDF(*(rename_map.get(name, name) for name in df.columns))


def drop_existing_columns(df: DataFrame, cols_to_drop: Sequence[str]) -> DataFrame:
    """Drop the given columns if present."""
    return _select_by_position(
        df, [name for name in df.columns if name not in cols_to_drop]
    )


def move_columns_to_front(df: DataFrame, leading_cols: Sequence[str]) -> DataFrame:
    """Move the given columns to the front if present, preserving the order of the rest."""
    positions = {name: position for position, name in enumerate(leading_cols)}
    return _select_by_position(
        df, sorted(df.columns, key=lambda name: positions.get(name, len(positions)))
    )


def _select_by_position(df: DataFrame, names: Sequence[str]) -> DataFrame:
    """Select columns by position to avoid ambiguity when two names differ only by case."""
    aliases = {name: f"_{position}" for position, name in enumerate(df.columns)}
    return (
        df.toDF(*aliases.values())
        .selectExpr(*(aliases[name] for name in names))
        .toDF(*names)
    )
