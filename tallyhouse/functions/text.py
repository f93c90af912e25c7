"""SQL expressions for tokenizing text into words and lines."""

# Only space, tab, LF, CR and form feed delimit words. "\s" would also split on vertical tabs.
_WORD = r"[^ \t\n\r\f]+"

# A line and its terminator (CRLF, CR, LF or end of input). Does not match an empty line at the end of input.
_LINE = r"(?!\z)([^\r\n]*)(?:\r\n|\r|\n|\z)"

_LETTERS_AND_DIGITS = r"[\p{L}\p{M}0-9]+"

BYTE_ORDER_MARK = "\N{ZERO WIDTH NO-BREAK SPACE}"


def lower_case(text: str) -> str:
    """Lowercase ``text`` using Unicode case mapping. Plain ``lower`` would depend on the JVM locale."""
    return f"collate(lower(collate({text}, 'UNICODE')), 'UTF8_BINARY')"


def split_words(text: str) -> str:
    """Split ``text`` into an array of words, preserving order, case and punctuation."""
    return f"regexp_extract_all({text}, r'{_WORD}', 0)"


def lines_of(text: str) -> str:
    """Split ``text`` into an array of lines without terminators. Empty text yields an empty array."""
    return f"regexp_extract_all({text}, r'{_LINE}', 1)"


def number_of_words(text: str) -> str:
    """Count the words in ``text``."""
    return f"regexp_count({text}, r'{_WORD}')"


def has_words(text: str) -> str:
    """Check whether ``text`` contains at least one word."""
    return f"regexp_like({text}, r'{_WORD}')"


def extract_normalized_words(text: str) -> str:
    """Extract the lowercase alphanumeric tokens used as model input. Null text yields an empty array."""
    return f"regexp_extract_all(coalesce({lower_case(text)}, ''), r'{_LETTERS_AND_DIGITS}', 0)"
