"""Quoting and escaping for SQL identifiers and string literals."""

# The dollar sign is escaped because Spark would substitute "${...}" in a statement.
_ESCAPES = str.maketrans({"\\": r"\\", "'": r"\'", "$": r"\044"})


def quoted(*names: str) -> str:
    """Return ``names`` as a comma-separated list of quoted SQL identifiers."""
    return ", ".join("`" + name.replace("`", "``") + "`" for name in names)


def literal(text: str) -> str:
    """Return ``text`` as an escaped SQL string literal."""
    return f"'{text.translate(_ESCAPES)}'"
