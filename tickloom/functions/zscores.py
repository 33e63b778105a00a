"""Z-score checks of a trade's ``price`` or ``volume`` against the ``<measure>_mean`` and ``<measure>_std`` columns."""

from pyspark.sql import Column
from pyspark.sql import functions as F

Z_SCORE_THRESHOLD = 3.0


def _abs_deviation_sql(measure: str) -> str:
    return f"abs(double({measure}) - {measure}_mean)"


def z_score(measure: str) -> Column:
    """Return the absolute z-score. If the standard deviation is 0, return null at the mean and infinity otherwise."""
    return F.expr(f"""
        CASE WHEN {measure}_std > 0 THEN {_abs_deviation_sql(measure)} / {measure}_std
             WHEN {_abs_deviation_sql(measure)} > 0 THEN double('infinity')
        END""")


def exceeds_z_threshold(measure: str, threshold: float = Z_SCORE_THRESHOLD) -> Column:
    """Return whether the value is strictly more than ``threshold`` standard deviations from the mean."""
    return F.expr(
        f"{_abs_deviation_sql(measure)} > {measure}_std * double({float(threshold)})"
    )


def triggered_rule_names(**rules: Column) -> Column:
    """Return the comma-separated names of triggered rules in argument order, or an empty string if there are none."""
    return F.concat_ws(
        ", ", *[F.when(condition, name) for name, condition in rules.items()]
    )
