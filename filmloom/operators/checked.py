"""Row-level input validation that quarantines invalid rows instead of dropping them."""

from collections.abc import Collection, Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    expr,
    inline,
    lit,
    struct,
    to_json,
    when,
)

from filmloom.functions.casts import TextType
from filmloom.workspace import stage


class BadInputError(ValueError):
    """Raised in strict mode for a row that would otherwise be quarantined."""


@dataclass(frozen=True)
class Checked:
    """Validated rows: ``problem`` is null for valid rows and ``raw_text`` is the original input.

    ``place`` lists the columns that identify a row's source location.
    """

    items: DataFrame
    place: Sequence[str]

    @property
    def rows(self) -> DataFrame:
        """The valid rows."""
        return self.items.filter("problem IS NULL").drop("problem", "raw_text")

    @property
    def rejects(self) -> DataFrame:
        """The invalid rows, in the quarantine schema."""
        return self.items.filter("problem IS NOT NULL").select(
            *self.place, "problem", "raw_text"
        )

    def stored(self) -> "Checked":
        """Stage the rows eagerly so they are parsed once; only invalid rows keep their raw text."""
        rejected_raw_text = when(col("problem").isNotNull(), col("raw_text"))
        return Checked(
            stage(self.items.withColumn("raw_text", rejected_raw_text)), self.place
        )

    def require_all_good(self) -> None:
        """Raise eagerly if any row is invalid; column pruning would remove a lazy check."""
        for reject in self.rejects.drop("raw_text").take(1):
            location = ", ".join(f"{name} {reject[name]}" for name in self.place)
            raise BadInputError(f"{location}: {reject.problem}")


def _failure_reason(
    column: str, text_type: TextType, required: bool, suffix: str = ""
) -> Column:
    """Return the conversion failure reason, 'missing' or 'malformed', or null for a valid value."""
    is_empty = expr(f"coalesce(`{column}`, '') = ''")
    reason_if_empty = when(is_empty, f"missing{suffix}" if required else None)
    return reason_if_empty.when(~text_type.fits(column), f"malformed{suffix}")


def convert_columns(
    df: DataFrame,
    location_col: str,
    types: Mapping[str, TextType],
    required: Collection[str] = (),
) -> Checked:
    """Cast string columns to ``types``, rejecting rows with malformed or missing required values."""
    failures = [
        _failure_reason(name, text_type, name in required, f" {name}")
        for name, text_type in types.items()
    ]
    validation_cols = {"problem": coalesce(*failures), "raw_text": to_json(struct("*"))}
    cast_cols = {
        name: expr(
            f"IF(`{name}` = '', NULL, try_cast(`{name}` AS {text_type.sql_type}))"
        )
        for name, text_type in types.items()
    }
    return Checked(df.withColumns(validation_cols | cast_cols), [location_col])


def conversion_failures(
    df: DataFrame,
    location_col: str,
    types: Mapping[str, TextType],
    required: Collection[str] = (),
) -> DataFrame:
    """Return every value that causes convert_columns to reject its row, with the reason."""
    column_results = [
        struct(
            lit(name).alias("column_name"),
            col(name).alias("raw_text"),
            _failure_reason(name, text_type, name in required).alias("reason"),
        )
        for name, text_type in types.items()
    ]
    return df.select(location_col, inline(array(*column_results))).filter(
        "reason IS NOT NULL"
    )
