"""Strict parsing of raw text fields.

Spark's casts accept more than the feeds allow (padded integers, dates without a time, ``yes`` for a boolean),
and whether they fail depends on the session config. These expressions validate the format first and return null
for invalid values, with ANSI mode on or off.
"""

from __future__ import annotations

# Field formats allowed in the feeds.
_INTEGER = r"^[+-]?[0-9]+\z"
_DECIMAL = r"^[+-]?(?:[0-9]+\.[0-9]*|\.[0-9]+)\z"
_PLAIN_NUMBER = r"^ *[+-]?(?:[0-9]+(?:\.[0-9]*)?|\.[0-9]+) *\z"
_EXPONENT_NUMBER = r"^ *[+-]?(?:[0-9]+(?:\.[0-9]*)?|\.[0-9]+)[eE][+-]?[0-9]+ *\z"
_TIME = r"^(?!0000)[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}\.[0-9]{3}\z"

FIELD_KINDS = ("empty", "integer", "decimal", "time", "text")


def parse_field(text: str, data_type: str) -> str:
    """Return SQL that parses the expression ``text`` as ``data_type``. Empty or invalid values become null."""
    cast = f"try_cast({text} AS {data_type})"
    if data_type == "string":
        return f"nullif({text}, '')"
    if data_type == "boolean":
        return f"CASE {text} WHEN '1' THEN true WHEN '0' THEN false END"
    if data_type in ("int", "bigint"):
        return f"CASE WHEN {text} RLIKE r'{_INTEGER}' THEN {cast} END"
    if data_type == "timestamp_ntz":
        return f"CASE WHEN {text} RLIKE r'{_TIME}' THEN {cast} END"
    if data_type.startswith("decimal"):
        # Check the magnitude as a double first: casting a value like 1E-99999999 to decimal takes minutes.
        magnitude = f"abs(try_cast({text} AS double))"
        return f"""CASE
            WHEN {text} RLIKE r'{_PLAIN_NUMBER}' THEN {cast}
            WHEN {text} RLIKE r'{_EXPONENT_NUMBER}' THEN
                CASE WHEN {magnitude} < 1E-39 THEN CAST(0 AS {data_type}) WHEN {magnitude} < 1E39 THEN {cast} END
        END"""
    raise ValueError(f"feeds cannot hold fields of type {data_type}")


def infer_field_kind(text: str) -> str:
    """Classify ``text`` as the first match in ``FIELD_KINDS``. Numbers can be any size, with no padding or exponent."""
    return f"""CASE
        WHEN {text} = '' THEN 'empty'
        WHEN {text} RLIKE r'{_INTEGER}' THEN 'integer'
        WHEN {text} RLIKE r'{_DECIMAL}' THEN 'decimal'
        WHEN {parse_field(text, "timestamp_ntz")} IS NOT NULL THEN 'time'
        ELSE 'text'
    END"""
