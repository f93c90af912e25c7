"""SQL expressions for writing and reading the directory layout of restored files.

Each file is split into chunks of consecutive lines. Every chunk has its own partition directory,
``file_name=NAME/first_line=N.K``, where K distinguishes chunks that start at the same line number. A line that cannot
be stored in a chunk file is escaped and written to a shared overflow file, along with the path of the single-line
chunk it represents.
"""

# Cannot collide with an escaped file name.
OVERFLOW_MARKER = "~aside"

MAX_NAME_LENGTH = 200

_CHUNK_PATH_PATTERN = (
    r"r'/file_name=([^/]*)/first_line=(-?[0-9]+)(?:\.[0-9]+)?/[^/]+\z'"
)
_ESCAPED_NAME_EXPR = f"regexp_extract(file_path, {_CHUNK_PATH_PATTERN}, 1)"

# Chunk metadata parsed from the ``file_path`` column. Both are null for files that are not chunks.
FILE_NAME_EXPR = f"if(file_path RLIKE {_CHUNK_PATH_PATTERN}, url_decode(replace({_ESCAPED_NAME_EXPR}, '~', '%')), NULL)"
FIRST_LINE_EXPR = (
    f"bigint(nullif(regexp_extract(file_path, {_CHUNK_PATH_PATTERN}, 2), ''))"
)


def escape_file_name(file_name: str) -> str:
    """Return SQL that encodes a name so it is valid on any file system and Spark won't escape it in partition paths."""
    return f"replace(replace(url_encode({file_name}), '*', '%2A'), '%', '~')"


def encode_overflow_line(escaped_name: str, first_line: str, line: str) -> str:
    """Return SQL that encodes a line and its chunk path for the overflow file."""
    return f"concat('/file_name=', {escaped_name}, '/first_line=', {first_line}, '/line ', url_encode({line}))"


def decode_overflow_line(file_path: str, line: str) -> tuple[str, str]:
    """Return SQL expressions that decode an overflow line's path and text. Other lines pass through unchanged."""
    is_overflow = f"startswith({line}, '/') AND contains({file_path}, '/file_name={OVERFLOW_MARKER}/')"
    return (
        f"if({is_overflow}, substring_index({line}, ' ', 1), {file_path})",
        f"if({is_overflow}, url_decode(substring_index({line}, ' ', -1)), {line})",
    )
