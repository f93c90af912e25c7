"""Exact arithmetic and formatting for monetary amounts.

Amounts are summed as decimals and cast to double only in final results, so totals do not depend on row order.
Each function takes SQL expressions and returns one.
"""

from __future__ import annotations


def exact_amount(quantity: str, price: str, factor: str) -> str:
    """Compute ``quantity * price * factor`` to all eight decimal places, given a price and factor with four each.

    Direct multiplication exceeds the maximum precision of 38, so Spark would reduce the scale by two.
    Multiplying by the factor's integer and fractional parts separately keeps both products within the limit.
    """
    gross = f"({quantity}) * ({price})"
    integer_term = f"CAST({gross} * floor({factor}) AS decimal(37,8))"
    fractional_term = f"{gross} * CAST(({factor}) - floor({factor}) AS decimal(4,4))"
    return f"CAST({integer_term} + {fractional_term} AS decimal(37,8))"


def prorated_amount(amount: str, quantity: str, base_quantity: str) -> str:
    """Compute ``amount * quantity / base_quantity`` to twelve decimal places, given integer quantities.

    Direct division keeps only six places, and rounding errors would accumulate across products. Instead, the integer
    part is computed exactly and the remainder is divided separately.
    """
    numerator = f"({amount}) * ({quantity})"
    remainder = f"({numerator} % ({base_quantity}))"
    integer_part = (
        f"CAST(({numerator} - {remainder}) / ({base_quantity}) AS decimal(37,12))"
    )
    return f"({integer_part} + CAST({remainder} / ({base_quantity}) AS decimal(13,12)))"


def format_amount(amount: str) -> str:
    """Format a double as its shortest round-trip string: ``40.5``, or ``1.25E7`` from 10^7 up and below 0.001.

    Casting to string is sufficient below 10^16. Above that, Java 17 may print extra digits.
    """
    return f"""CASE
        WHEN abs({amount}) < 1E16 THEN CAST({amount} AS string)
        ELSE concat(if({amount} < 0, '-', ''), {_format_large_double(f"abs({amount})")})
    END"""


def _format_large_double(value: str) -> str:
    """Format an integer-valued double below 10^33 with the lowest precision (15, 16 or 17) that round-trips."""
    radix = 2**48
    digits = f"""CAST(
        CAST(floor({value} / {radix}) AS decimal(19,0)) * {radix}BD + CAST({value} % {radix} AS bigint)
        AS string)"""
    mantissa = (
        f"CAST((CAST(rpad({digits}, kept + 1, '0') AS bigint) + 5) div 10 AS string)"
    )
    formatted = f"""concat(
        left({mantissa}, 1), '.', substr({mantissa}, 2, 1), trim(TRAILING '0' FROM substr({mantissa}, 3)),
        'E', length({digits}) + length({mantissa}) - kept - 1)"""
    return f"filter(transform(array(15, 16, 17), kept -> {formatted}), form -> CAST(form AS double) = {value})[0]"
