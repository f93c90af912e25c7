"""Tests for parsing raw fields and for computing and formatting amounts. The corrupt input is synthetic."""

from datetime import datetime
from decimal import Decimal
from random import Random

import pytest

from tallyhouse.functions.fields import parse_field
from tallyhouse.functions.money import exact_amount, format_amount
from tallyhouse.settings import session_settings
from tests.building import table
from tests.comparing import collect_sorted_rows

VALID_VALUES = {
    "int": {"3": 3, "+417": 417, "-00417": -417, "2147483647": 2**31 - 1},
    "bigint": {"-9223372036854775808": -(2**63), "0" * 30 + "7": 7},
    "boolean": {"0": False, "1": True},
    "string": {' "a" ': ' "a" '},
    "timestamp_ntz": {
        "2024-02-29 23:59:59.007": datetime(2024, 2, 29, 23, 59, 59, 7000)
    },
    "decimal(28,6)": {
        ".05": Decimal("0.05"),
        "5.": Decimal(5),
        " 1.25E2 ": Decimal(125),
        "0.0000005": Decimal("0.000001"),
        "-0.0000005": Decimal("-0.000001"),
        "1E-99999999": Decimal(0),
        "9" * 22: Decimal("9" * 22),
    },
}

INVALID_VALUES = {
    "int": ["NULL", "3.0", " 3", "3 ", "2147483648", "٣", "+", "1e2"],
    "bigint": ["9223372036854775808"],
    "boolean": ["true", "2", " 1"],
    "string": [],
    "timestamp_ntz": [
        "2025-02-29 00:00:00.000",
        "2025-01-01",
        "2025-01-01 24:00:00.000",
        "2025-01-01T00:00:00.000",
    ],
    "decimal(28,6)": [
        "12,50",
        "NaN",
        "Infinity",
        "1d",
        ".",
        "1E99999999",
        "9" * 22 + ".9999995",
    ],
}


@pytest.mark.parametrize("ansi", ["true", "false"])
@pytest.mark.parametrize("data_type", VALID_VALUES)
def test_parses_valid_values_and_returns_null_for_invalid(spark, data_type, ansi):
    expected = VALID_VALUES[data_type] | dict.fromkeys(["", *INVALID_VALUES[data_type]])
    with session_settings(spark, {"spark.sql.ansi.enabled": ansi}):
        raw_df = table(spark, "text string", [(text,) for text in expected])
        assert (
            dict(
                collect_sorted_rows(
                    raw_df.selectExpr("text", parse_field("text", data_type))
                )
            )
            == expected
        )


def test_rejects_unsupported_type():
    with pytest.raises(ValueError, match="binary"):
        parse_field("text", "binary")


def format_shortest_decimal(amount: float) -> str:
    if amount == 0 or 0.001 <= abs(amount) < 1e7:
        return repr(amount)
    mantissa, exponent = f"{Decimal(repr(amount)).normalize():E}".split("E")
    return f"{mantissa if '.' in mantissa else mantissa + '.0'}E{int(exponent)}"


def test_format_amount_uses_shortest_representation(spark):
    rng = Random(2)
    amounts = [
        0.0,
        40.5,
        1e7,
        9999999.999999,
        -1.25e7,
        0.001,
        0.000999,
        1e16,
        2e23,
        1e23,
        2.0**62,
    ]
    amounts += [
        float(Decimal(rng.randrange(-(10**n_digits), 10**n_digits)).scaleb(-6))
        for n_digits in [*range(1, 34)] * 30
    ]
    formatted_df = table(spark, "amount double", zip(amounts)).selectExpr(
        "amount", format_amount("amount")
    )
    assert dict(collect_sorted_rows(formatted_df)) == {
        amount: format_shortest_decimal(amount) for amount in amounts
    }


def test_exact_amount_preserves_eight_decimal_places(spark):
    factors = (2**31 - 1, Decimal("1234567.8901"), Decimal("-1.0003"))
    factors_df = table(
        spark, "quantity int, price decimal(19,4), factor decimal(19,4)", [factors]
    )
    amount_df = factors_df.selectExpr(exact_amount("quantity", "price", "factor"))
    assert collect_sorted_rows(amount_df) == [(factors[0] * factors[1] * factors[2],)]
