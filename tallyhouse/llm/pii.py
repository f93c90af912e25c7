"""Format-preserving PII pseudonymization, using only built-in Spark functions and no shuffle.

Each value that passes validation for its PII type is encoded as a list of symbols, each with its own radix. A keyed
Feistel network encrypts the list, and the result is rendered in the original format with any check digits recomputed.
Equal values therefore get the same pseudonym in every document, distinct values never collide, and each pseudonym is
itself a valid value of the same type.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame

from tallyhouse.functions.quoting import literal
from tallyhouse.llm.documents import select_texts

_FEISTEL_ROUNDS = 10


@dataclass(frozen=True)
class PiiFormat:
    """A text format for one PII type. All fields except the first two are SQL expressions over the string ``value``.

    Attributes:
        pattern: A Java regular expression. Patterns must be mutually exclusive across formats.
        symbols: The part of the value to permute, as an array of at least two integers.
        radices: The number of possible values for each symbol.
        written: The pseudonym, rendered from the array ``permuted``.
    """

    kind: str
    pattern: str
    is_valid: str
    symbols: str
    radices: str
    written: str


def _let(name: str, expr: str, body: str) -> str:
    """Build SQL that evaluates ``expr`` once and binds it to ``name`` within ``body``."""
    return f"transform(array({expr}), {name} -> {body})[0]"


def _numbers(text: str, pattern: str = "[0-9]") -> str:
    return f"CAST(regexp_extract_all({text}, '{pattern}', 0) AS array<int>)"


def _replace_matches(text: str, pattern: str, replacements: str) -> str:
    """Build SQL that replaces the n-th match of ``pattern`` in ``text`` with the n-th element of ``replacements``."""
    segments = f"split({text}, {literal(pattern)}, -1)"
    return f"array_join(zip_with({segments}, {replacements}, (gap, part) -> concat(gap, coalesce(string(part), ''))), '')"


def _decimal_radices(symbols: str) -> str:
    return f"array_repeat(10, size({symbols}))"


def _card_format() -> PiiFormat:
    """Build the payment card format. The first digit (the major industry identifier) is preserved."""

    def luhn_sum(digits: str) -> str:
        weighted = f"transform(reverse({digits}), (d, i) -> if(i % 2 = 0, d, 2 * d - if(d > 4, 9, 0)))"
        return f"aggregate({weighted}, 0, (total, d) -> total + d)"

    account_digits = _numbers("substr(value, 2, length(value) - 2)")
    payload = "array_prepend(permuted, int(left(value, 1)))"
    return PiiFormat(
        "card",
        r"[2-6]\d{12,18}|[2-6]\d{3}(?:[ -]\d{4}){3}|3\d{3}[ -]\d{6}[ -]\d{4,5}",
        f"{luhn_sum(_numbers('value'))} % 10 = 0",
        account_digits,
        _decimal_radices(account_digits),
        _replace_matches(
            "value",
            "[0-9]",
            f"array_append({payload}, pmod(-{luhn_sum(f'array_append({payload}, 0)')}, 10))",
        ),
    )


def _iban_format() -> PiiFormat:
    """Build the IBAN format. Letters, which identify the country and sometimes the bank, are preserved."""

    def mod_97(text: str) -> str:
        step = (
            "if(c <= '9', rest * 10 + ascii(c) - 48, rest * 100 + ascii(c) - 55) % 97"
        )
        return f"aggregate(regexp_extract_all({text}, '[0-9A-Z]', 0), 0, (rest, c) -> {step})"

    def with_check_digits(account: str) -> str:
        remainder = mod_97(f"concat({account}, left(value, 2), '00')")
        return f"concat(left(value, 2), lpad(98 - {remainder}, 2, '0'), {account})"

    digits = _numbers("substr(value, 5)")
    return PiiFormat(
        "iban",
        r"[A-Z]{2}\d{2}(?:[A-Z\d]{11,30}|(?: [A-Z\d]{4}){2,7}(?: \d{1,3})?)",
        f"size({digits}) > 1 AND value = {with_check_digits('substr(value, 5)')}",
        digits,
        _decimal_radices(digits),
        _let(
            "account",
            _replace_matches("substr(value, 5)", "[0-9]", "permuted"),
            with_check_digits("account"),
        ),
    )


def _phone_format() -> PiiFormat:
    """Build the format for international and North American phone numbers.

    Only the last seven digits change, whether or not a country code is present.
    """
    digits = _numbers("value")
    return PiiFormat(
        "phone",
        r"\+[1-9]\d{7,14}|(?:\+1[ .-]?)?(?:\(\d{3}\) ?|\d{3}[.-])\d{3}[ .-]\d{4}|\+1 \d{3} \d{3}[ -]\d{4}"
        r"|\+[2-9]\d{0,2}[ .-](?:\(\d{1,4}\) ?)?\d{1,10}(?:[ .-]\d{2,8}){0,4}",
        f"size({digits}) BETWEEN 8 AND 15",
        f"slice({digits}, -7, 7)",
        "array_repeat(10, 7)",
        _replace_matches(
            "value",
            "[0-9]",
            f"concat(slice({digits}, 1, size({digits}) - 7), permuted)",
        ),
    )


def _ssn_format() -> PiiFormat:
    """Build the US SSN format. Valid areas are 001 to 899 except 666, and the group and serial must be nonzero."""
    area = "int(left(value, 3))"
    group = "int(substr(value, 5, 2))"
    serial = "int(right(value, 4))"
    return PiiFormat(
        "ssn",
        r"\d{3}-\d{2}-\d{4}",
        f"{area} BETWEEN 1 AND 899 AND {area} != 666 AND {group} > 0 AND {serial} > 0",
        f"array({area} - if({area} > 666, 2, 1), {serial} - 1, {group} - 1)",
        "array(898, 9999, 99)",
        "format_string('%03d-%02d-%04d', permuted[0] + if(permuted[0] < 665, 1, 2), permuted[2] + 1, permuted[1] + 1)",
    )


def _ipv4_format() -> PiiFormat:
    """Build the IPv4 address format. The number of digits in each octet is preserved."""
    octets = _numbers("value", "[0-9]+")
    lower_bound = "CASE WHEN octet < 10 THEN 0 WHEN octet < 100 THEN 10 ELSE 100 END"
    return PiiFormat(
        "ip",
        r"(?<!\d\.)(?:0|[1-9]\d{0,2})(?:\.(?:0|[1-9]\d{0,2})){3}(?!\.\d)",
        f"array_max({octets}) < 256",
        f"transform({octets}, octet -> octet - {lower_bound})",
        f"transform({octets}, octet -> CASE WHEN octet < 10 THEN 10 WHEN octet < 100 THEN 90 ELSE 156 END)",
        f"array_join(zip_with({octets}, permuted, (octet, symbol) -> string({lower_bound} + symbol)), '.')",
    )


def _date_format(pattern: str, date_fmt: str) -> PiiFormat:
    """Build a format for dates from 1900 to 2099 (17 x 4297 days). A date gets the same pseudonym in every format."""
    year, month, day = (
        f"int(substr(value, {date_fmt.index(part) + 1}, {len(part)}))"
        for part in ("yyyy", "MM", "dd")
    )
    date = f"try_cast(concat_ws('-', {year}, {month}, {day}) AS date)"
    return PiiFormat(
        "date",
        pattern,
        f"{date} IS NOT NULL",
        _let(
            "days",
            f"datediff({date}, DATE '1900-01-01')",
            "array(int(days DIV 4297), days % 4297)",
        ),
        "array(17, 4297)",
        f"date_format(to_timestamp_ntz(date_add(DATE '1900-01-01', permuted[0] * 4297 + permuted[1])), '{date_fmt}')",
    )


def _characters(
    kind: str,
    pattern: str,
    char_ranges: Sequence[str],
    before: str,
    part: str,
    after: str,
) -> PiiFormat:
    """Build a format that replaces each character in ``part`` with one from the same character range.

    ``char_ranges`` must be Latin-1 ranges in ascending order. Characters outside them are preserved.
    """
    char_class = f"[{''.join(char_ranges)}]"
    characters = f"regexp_extract_all({part}, '{char_class}', 0)"
    lower_bound = (
        "CASE "
        + " ".join(
            f"WHEN c <= '{high}' THEN {ord(low)}" for low, _, high in char_ranges
        )
        + " END"
    )
    upper_bound = (
        "CASE "
        + " ".join(f"WHEN c <= '{high}' THEN {ord(high)}" for _, _, high in char_ranges)
        + " END"
    )
    replaced = _replace_matches(
        part,
        char_class,
        f"transform({characters}, (c, i) -> chr({lower_bound} + permuted[i]))",
    )
    # Pad with a radix-1 symbol (always 0) so that a single character still gives the Feistel network two halves.
    return PiiFormat(
        kind,
        pattern,
        f"size({characters}) > 0",
        f"array_append(transform({characters}, c -> ascii(c) - {lower_bound}), 0)",
        f"array_append(transform({characters}, c -> {upper_bound} - {lower_bound} + 1), 1)",
        f"concat({before}, {replaced}, {after})",
    )


_SECRET_PREFIX_PATTERN = (
    r"(?i:token|secret|password|api[_-]?key)[^\w\n]{0,4}[=:][^\w\n]{0,6}"
)
_SECRET_PREFIX_EXPR = f"regexp_extract(value, {literal(_SECRET_PREFIX_PATTERN)}, 0)"

FORMATS = (
    _characters(
        "email",
        r"[\p{L}\d][\p{L}\d._%+-]{0,63}+@[\p{L}\d-]{1,63}(?:\.[\p{L}\d-]{1,63}){1,8}",
        ["0-9", "A-Z", "a-z", "À-Ö", "Ø-Þ", "ß-ö", "ø-ÿ"],
        before="''",
        part="substring_index(value, '@', 1)",
        after="substr(value, instr(value, '@'))",
    ),
    _characters(
        "secret",
        _SECRET_PREFIX_PATTERN + r"(?=[\w-]{0,255}\d)\w[\w-]{15,255}",
        ["0-9", "A-F", "G-Z", "a-f", "g-z"],
        before=_SECRET_PREFIX_EXPR,
        part=f"substr(value, length({_SECRET_PREFIX_EXPR}) + 1)",
        after="''",
    ),
    _iban_format(),
    _card_format(),
    _ssn_format(),
    _phone_format(),
    _ipv4_format(),
    _date_format(r"(?:19|20)\d\d-\d\d-\d\d", "yyyy-MM-dd"),
    _date_format(r"(?:19|20)\d\d/\d\d/\d\d", "yyyy/MM/dd"),
    _date_format(r"\d\d/\d\d/(?:19|20)\d\d", "MM/dd/yyyy"),
    _date_format(r"\d\d\.\d\d\.(?:19|20)\d\d", "dd.MM.yyyy"),
)


def pseudonymize(
    docs: DataFrame, secret: str, formats: Sequence[PiiFormat] = FORMATS
) -> DataFrame:
    """Replace the PII in each text with pseudonyms of the same length and format.

    Values that fail validation, such as a card number with a wrong check digit or 30 February, are left unchanged. Null
    text becomes an empty string. The secret appears in the query plan, so event logs are as sensitive as the secret.

    Returns:
        One row per input row: doc_id, text, n_replaced and kinds (the sorted PII types of the replaced values).
    """
    return _transform_pii(docs, secret, formats, forward=True)


def depseudonymize(
    docs: DataFrame, secret: str, formats: Sequence[PiiFormat] = FORMATS
) -> DataFrame:
    """Reverse ``pseudonymize``, given the same secret and formats. The output schema is the same."""
    return _transform_pii(docs, secret, formats, forward=False)


def _transform_pii(
    docs: DataFrame, secret: str, formats: Sequence[PiiFormat], forward: bool
) -> DataFrame:
    if not secret:
        raise ValueError("pseudonyms need a secret")

    def case_by_format(branches: Sequence[str]) -> str:
        return f"CASE format {' '.join(f'WHEN {idx} THEN {expr}' for idx, expr in enumerate(branches))} END"

    # A date may be followed directly by a time, as in 2024-05-01T12:00.
    pii_pattern = rf"(?<![0-9A-Za-z])(?:{'|'.join(fmt.pattern for fmt in formats)})(?:(?![0-9A-Za-z])|(?=T\d\d:))"
    validation_cases = " ".join(
        f"WHEN value RLIKE {literal(f'^(?:{fmt.pattern})$')} THEN if({fmt.is_valid}, {idx}, NULL)"
        for idx, fmt in enumerate(formats)
    )
    kind = case_by_format([literal(fmt.kind) for fmt in formats])
    permuted = _feistel(
        case_by_format([fmt.symbols for fmt in formats]), kind, secret, forward
    )
    permuted = _let(
        "radices", case_by_format([fmt.radices for fmt in formats]), permuted
    )
    pseudonym = _let(
        "permuted", permuted, case_by_format([fmt.written for fmt in formats])
    )
    pseudonyms = f"zip_with(found, formats, (value, format) -> if(format IS NULL, value, {pseudonym}))"

    # Every format contains a digit or an at sign, and prefiltering on those is much cheaper than trying all patterns.
    matches = f"if(text RLIKE '[0-9@]', regexp_extract_all(text, {literal(pii_pattern)}, 0), array())"
    scanned = select_texts(docs).selectExpr("*", f"{matches} AS found")
    validated = scanned.selectExpr(
        "*", f"transform(found, value -> CASE {validation_cases} END) AS formats"
    )
    return validated.selectExpr(
        "doc_id",
        f"if(size(found) = 0, text, {_replace_matches('text', pii_pattern, pseudonyms)}) AS text",
        "bigint(size(array_compact(formats))) AS n_replaced",
        f"sort_array(array_distinct(transform(array_compact(formats), format -> {kind}))) AS kinds",
    )


def _feistel(symbols: str, tweak: str, secret: str, forward: bool) -> str:
    """Build SQL that applies a Feistel network to an array of symbols, bounded by the SQL array ``radices``.

    The symbols at even and odd indices form the two halves. Each round adds a keyed SHA-256 of one half to the other,
    so subtracting the same values in reverse round order inverts it.
    """
    rounds, sign = (
        (f"sequence(1, {_FEISTEL_ROUNDS})", "+")
        if forward
        else (f"sequence({_FEISTEL_ROUNDS}, 1)", "-")
    )
    other_half = "CAST(filter(state, (other, j) -> j % 2 != step % 2) AS array<string>)"
    message = f"concat_ws(':', {literal(secret)}, {tweak}, string(size(state)), string(step), string(i), {other_half})"
    shift = f"bigint(conv(left(sha2({message}, 256), 15), 16, 10))"
    new_symbol = (
        f"if(i % 2 = step % 2, int(pmod(symbol {sign} {shift}, radices[i])), symbol)"
    )
    return f"aggregate({rounds}, {symbols}, (state, step) -> transform(state, (symbol, i) -> {new_symbol}))"
