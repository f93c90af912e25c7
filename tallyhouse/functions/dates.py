"""SQL expressions for date arithmetic that is independent of the session time zone."""


def truncate_to_month(date_expr: str) -> str:
    """Truncate a date or ``timestamp_ntz`` to the first day of its month."""
    return f"trunc(CAST({date_expr} AS date), 'month')"


def value_in_previous_month(value: str, key: str) -> str:
    """Return the key's ``value`` for the previous calendar month, or 0 if that month has no row.

    Expects one row per key and ``month_start``, so window partitions stay small even for hot keys.
    """
    window = f"(PARTITION BY {key} ORDER BY month_start)"
    return f"if(lag(month_start) OVER {window} = add_months(month_start, -1), lag({value}) OVER {window}, 0)"
