"""Column expressions shared by operators; all run inside the JVM (no Python UDFs)."""

from mercato.functions.text import (
    entity_of_name, extension_of_name, first_digit_run, standalone_number, stored_column_name,
    stored_name_expr,
)
from mercato.functions.time import utc_date, utc_hour, utc_month, utc_month_index, utc_text

__all__ = [
    "entity_of_name", "extension_of_name", "first_digit_run", "standalone_number",
    "stored_column_name", "stored_name_expr", "utc_date", "utc_hour", "utc_month",
    "utc_month_index", "utc_text",
]
