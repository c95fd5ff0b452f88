"""Text expressions: order-id cleaning, market numbers and entities from file names,
and column-name normalisation."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# A run of ASCII digits with no letter, digit or underscore on either side.
STANDALONE_NUMBER = r"(?<![\p{L}\p{Nd}_])([0-9]+)(?![\p{L}\p{Nd}_])"


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def first_digit_run(c) -> Column:
    """First run of ASCII digits as text, leading zeros kept; '' when none; null stays null.

    'ORD-00123-0' -> '00123', 'A1-22' -> '1', '-' -> ''.
    """
    return F.regexp_extract(_col(c), "[0-9]+", 0)


def standalone_number(c) -> Column:
    """First standalone number in a file name as int, or null.

    'Market 2 Orders 07-013.csv' -> 2; 'Market_1_Orders_p03k012.csv' -> null.
    """
    digits = F.regexp_extract(_col(c), STANDALONE_NUMBER, 1)
    return F.when(digits != "", digits.try_cast("int"))


def extension_of_name(c) -> Column:
    """Text after the last dot of a file name ('' when there is no dot)."""
    c = _col(c)
    return F.when(c.contains("."), F.substring_index(c, ".", -1)).otherwise(F.lit(""))


def entity_of_name(c) -> Column:
    """First of 'customers', 'orders', 'deliveries' the name contains in any case, else null."""
    low = F.lower(_col(c))
    return (F.when(low.contains("customers"), F.lit("customers"))
            .when(low.contains("orders"), F.lit("orders"))
            .when(low.contains("deliveries"), F.lit("deliveries")))


def is_data_file_name(c) -> Column:
    """Name ends in 'csv' or 'json' (exact case) and names an entity."""
    c = _col(c)
    return (c.endswith("csv") | c.endswith("json")) & entity_of_name(c).isNotNull()


def stored_column_name(raw: str) -> str:
    """Stored column name of a raw export header: lower case, spaces to '_', rest kept."""
    return raw.lower().replace(" ", "_")


def stored_name_expr(c) -> Column:
    """Column form of stored_column_name."""
    return F.replace(F.lower(_col(c)), F.lit(" "), F.lit("_"))


def header_binding_name(c) -> Column:
    """Header name as matched against stored columns: stored form without parentheses."""
    return F.regexp_replace(stored_name_expr(c), r"[()]", "")
