"""Parse raw strings into typed values. Missing and malformed values both become null."""

from collections.abc import Callable, Iterable
from dataclasses import dataclass

from pyspark.sql import Column
from pyspark.sql import functions as F

_DATE_PATTERN = r"(?!0000)\d{4}-\d\d-\d\d"
_TIME_PATTERN = r"\d\d:\d\d(?::\d\d(?:\.\d+)?)?"


@dataclass(frozen=True)
class TextType:
    """Target SQL type and format validation for a raw string column.

    Spark's casts are more lenient than the export format ('2018' casts to a timestamp) and incur
    the cost of an exception for each invalid value. Values are therefore cast only if they
    satisfy the SQL predicate built by `screen`.
    """

    sql_type: str
    screen: Callable[[str], str] | None = None

    def sql(self, column: str) -> str:
        """Return the SQL expression that parses `column`."""
        if self.screen is None:
            return f"nullif({column}, '')"
        return f"CASE WHEN {self.screen(column)} THEN try_cast({column} AS {self.sql_type}) END"

    def read(self, column: str) -> Column:
        """Parse `column` into the target type."""
        return F.expr(self.sql(column))

    def rejects(self, column: str) -> Column:
        """Return whether `column` is non-empty and fails to parse; null for null input."""
        return F.expr(f"{column} <> '' AND {self.sql(column)} IS NULL")


def _looks_like_day(text: str) -> str:
    return rf"{text} RLIKE r'\A\s*{_DATE_PATTERN}\s*\z'"


def _looks_like_time(text: str) -> str:
    # The regex is slower than the cast, so values formatted as YYYY-MM-DD HH:MM:SS skip it. The
    # cast requires digits between these separators, but accepts a time zone after the last one.
    fast_path = (
        f"octet_length({text}) = 19 AND {text} > '1' "
        f"AND instr({text}, '-') = 5 AND instr({text}, ':') = 14 "
        f"AND right({text}, 3) BETWEEN ':00' AND ':59' AND right({text}, 1) BETWEEN '0' AND '9'"
    )
    return rf"({fast_path}) OR {text} RLIKE r'\A\s*{_DATE_PATTERN}(?:[ T]{_TIME_PATTERN})?\s*\z'"


def _looks_like_number(text: str) -> str:
    # Spaces, signs, the decimal point and digits sort before ':', and letters after it. Comparing
    # byte and character lengths rejects non-ASCII digits.
    return f"{text} > '' AND {text} < ':' AND octet_length({text}) = length({text})"


TEXT = TextType("string")
DAY = TextType("date", _looks_like_day)
TIME = TextType("timestamp_ntz", _looks_like_time)
INTEGER = TextType("int", _looks_like_number)
NUMBER = TextType("decimal(38,18)", _looks_like_number)
MONEY = TextType("decimal(12,2)", _looks_like_number)
RATE = TextType("decimal(12,6)", _looks_like_number)


def nullify_empty_strings(columns: Iterable[str]) -> dict[str, Column]:
    """Map each column name to an expression that replaces empty strings with null."""
    return {name: TEXT.read(name) for name in columns}
