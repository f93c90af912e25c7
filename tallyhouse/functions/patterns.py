"""SQL expressions that remove skip patterns from a line sequentially.

Three regex passes over a text cost more than counting its words, and skip files contain hundreds of
patterns. Passes are therefore fused or skipped wherever that cannot change the result.
"""

from __future__ import annotations

import re
from collections.abc import Callable, Sequence
from itertools import groupby

from tallyhouse.functions.quoting import literal

# A literal character in a regular expression, escaped or unescaped.
_LITERAL_CHAR = r"(?:[^\\.^$*+?()\[\]{}|]|\\[^A-Za-z0-9])"

_WHOLE_WORD = re.compile(r"\\b([A-Za-z0-9]+)\\b")
_SINGLE_CHAR = re.compile(rf"({_LITERAL_CHAR})|\[([^\\\[\]^&-]+)\]")
_LITERAL_PREFIX = re.compile(rf"\^?({_LITERAL_CHAR}+)(?![*?]|\{{0|\\Q)[^|]*")


def remove_patterns(line: str, patterns: Sequence[str]) -> str:
    """Remove matches of ``patterns`` (Java syntax) from ``line``, applying each pattern to the previous result."""
    fused = fuse_patterns(patterns)
    if not fused:
        return line
    return f"aggregate(sequence(1, {len(fused)}), {line}, (rest, step) -> {_apply_step(fused, 'step', 'rest')})"


def track_removal_lengths(line: str, patterns: Sequence[str]) -> str:
    """Return an array of the length of ``line`` in code points, initially and after removing each pattern."""
    if not patterns:
        return f"array(length({line}))"
    remaining_text = _apply_step(patterns, "step", "state.rest")
    lengths = "concat(state.lengths, array(length(state.rest)))"
    return f"""aggregate(
        sequence(1, {len(patterns)}),
        named_struct('rest', {line}, 'lengths', CAST(array() AS array<int>)),
        (state, step) -> named_struct('rest', {remaining_text}, 'lengths', {lengths}),
        state -> {lengths})"""


def fuse_patterns(patterns: Sequence[str]) -> list[str]:
    r"""Combine patterns into a shorter, equivalent list. For example, a stop-word list becomes a single pattern.

    Patterns in general cannot be combined, because one deletion can create or destroy a match of the next.
    That cannot happen within a run of single characters, nor within a run of whole words like ``\bthe\b``.
    """
    non_empty = [pattern for pattern in patterns if pattern]
    return _fuse_runs(
        _fuse_runs(non_empty, _SINGLE_CHAR, _build_char_class),
        _WHOLE_WORD,
        _build_word_alternation,
    )


def extract_literal_prefix(pattern: str) -> str:
    """Return a literal prefix shared by all matches of ``pattern``, or an empty string if none is detected."""
    match = _LITERAL_PREFIX.fullmatch(pattern)
    return _unescape(match[1]) if match else ""


def _fuse_runs(
    patterns: Sequence[str], matcher: re.Pattern, combine: Callable[[list[str]], str]
) -> list[str]:
    fused = []
    for is_fusable, group in groupby(
        patterns, key=lambda pattern: bool(matcher.fullmatch(pattern))
    ):
        run = list(group)
        if is_fusable and len(run) > 1:
            run = [
                combine(
                    [
                        _unescape(match[match.lastindex])
                        for match in map(matcher.fullmatch, run)
                    ]
                )
            ]
        fused.extend(run)
    return fused


def _build_char_class(characters: list[str]) -> str:
    return f"[{re.escape(''.join(characters))}]"


def _build_word_alternation(words: list[str]) -> str:
    """Build a whole-word alternation, grouped by first character because Java tries alternatives sequentially."""
    by_initial = groupby(sorted(words), key=lambda word: word[0])
    branches = (
        f"{initial}(?:{'|'.join(word[1:] for word in group)})"
        for initial, group in by_initial
    )
    return rf"\b(?=[A-Za-z0-9])(?:{'|'.join(branches)})\b"


def _unescape(escaped: str) -> str:
    return re.sub(r"\\(.)", r"\1", escaped, flags=re.DOTALL)


def _apply_step(patterns: Sequence[str], index: str, line: str) -> str:
    """Remove matches of the pattern at the 1-based ``index`` from ``line``.

    The expression stays flat however long the list is, and each pattern is a literal that compiles once per task.
    """
    return f"elt({index}, {', '.join(_remove_pattern(line, pattern) for pattern in patterns)})"


def _remove_pattern(line: str, pattern: str) -> str:
    if not pattern:
        return line
    replace_expr = f"regexp_replace({line}, {literal(pattern)}, '')"
    prefix = extract_literal_prefix(pattern)
    return (
        f"if(contains({line}, {literal(prefix)}), {replace_expr}, {line})"
        if prefix
        else replace_expr
    )
