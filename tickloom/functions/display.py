"""Locale-independent formatting of numbers and labels for the dashboard."""

from pyspark.sql import Column
from pyspark.sql import functions as F

# Display labels for trades labelled as anomalies (with a warning emoji) and for all other trades.
ANOMALY_LABEL = "⚠️ Yes"
NORMAL_LABEL = "No"

# Every double at or above this magnitude is an integer.
_MAX_EXACT_DOUBLE_INT = 2.0**53
_UINT32_MODULUS = 2**32


def format_count(count: Column | str) -> Column:
    """Format a count with thousands separators, e.g. ``1,234``."""
    return F.format_number(count, 0)


def value_text(amount: Column | str) -> Column:
    """Format a dollar amount with thousands separators and two decimal places, e.g. ``$1,234.50``."""
    return F.concat(F.lit("$"), F.format_number(amount, 2))


def price_text(price: Column | str) -> Column:
    """Format a price as ``$1234.50``. Doubles are rounded half to even based on their exact binary value."""
    return F.replace(value_text(price), F.lit(","))


def format_whole_dollars(amount: Column) -> Column:
    """Cast ``amount`` to double and format it as whole dollars, rounding half to even, e.g. ``$1,234``."""
    amount_double = amount.cast("double")
    # The JVM zero-pads large doubles. Convert to decimal via two 32-bit halves to preserve every digit.
    high_bits = F.floor(amount_double / _UINT32_MODULUS)
    exact_decimal = high_bits.cast("decimal(20,0)") * _UINT32_MODULUS + (
        amount_double - high_bits * float(_UINT32_MODULUS)
    ).cast("bigint")
    formatted = F.when(
        F.abs(amount_double) < _MAX_EXACT_DOUBLE_INT, format_count(amount_double)
    ).otherwise(format_count(exact_decimal))
    return F.concat(F.lit("$"), formatted)


def format_anomaly_label(is_anomaly: Column) -> Column:
    return F.when(is_anomaly, ANOMALY_LABEL).otherwise(NORMAL_LABEL)
