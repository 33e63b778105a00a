"""Walk-forward backtest of the z-score tests with nightly retraining."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tickloom.functions.money import to_cents
from tickloom.functions.times import utc_date
from tickloom.functions.zscores import exceeds_z_threshold
from tickloom.operators.joins import lookup_join
from tickloom.operators.listings import newest_first
from tickloom.operators.ordered import top_n_per_key
from tickloom.operators.training import MAX_TRAINING_ROWS, MIN_TRAINING_ROWS
from tickloom.schemas import BASELINE_FIELDS, EVENT_TIME_ORDER
from tickloom.session import materialize

_SYMBOL_DAY_KEY = ["symbol", "trade_day"]

# Values are scaled to integers by these factors so that differences of sums are exact.
_SCALE_FACTORS = {"price": 100, "volume": 1}


def walk_forward_zscores(
    trades: DataFrame,
    max_rows: int = MAX_TRAINING_ROWS,
    min_rows: int = MIN_TRAINING_ROWS,
) -> DataFrame:
    """Count z-score outliers per symbol and day, using the last ``max_rows`` trades before that day as the baseline."""
    dated_trades = trades.select(
        "symbol",
        *EVENT_TIME_ORDER,
        "price",
        "volume",
        utc_date("trade_ts").alias("trade_day"),
    )
    baselines = materialize(
        _compute_daily_baselines(dated_trades, max_rows).filter(
            F.col("n_train") >= min_rows
        )
    )
    return (
        lookup_join(dated_trades.drop(*EVENT_TIME_ORDER), baselines, *_SYMBOL_DAY_KEY)
        .groupBy(*_SYMBOL_DAY_KEY)
        .agg(
            *[F.first(name).alias(name) for name in ("n_train", *BASELINE_FIELDS)],
            F.count("*").alias("trade_count"),
            F.count_if(exceeds_z_threshold("price")).alias("price_flags"),
            F.count_if(exceeds_z_threshold("volume")).alias("volume_flags"),
        )
    )


def _compute_daily_baselines(dated_trades: DataFrame, max_rows: int) -> DataFrame:
    """Compute each symbol's baseline as of the start of each day on which it trades.

    Only a day's last ``max_rows`` trades can be training rows, so each window partition holds at most that many rows
    per day. At each day's first row, the training sums are the difference of two running sums.
    """
    latest_daily_trades = top_n_per_key(
        dated_trades, _SYMBOL_DAY_KEY, newest_first(), max_rows
    )
    symbol_window = Window.partitionBy("symbol").orderBy(*EVENT_TIME_ORDER)
    values = {
        "price": to_cents("price").cast("decimal(10,0)"),
        "volume": F.col("volume").cast("decimal(10,0)"),
    }
    terms = {"n_train": F.lit(1)}
    for measure, value in values.items():
        terms |= {f"{measure}_sum": value, f"{measure}_squares": value * value}

    preceding_window = symbol_window.rowsBetween(Window.unboundedPreceding, -1)
    running_sums = latest_daily_trades.withColumns(
        {name: F.sum(term).over(preceding_window) for name, term in terms.items()}
    )
    training_sums = running_sums.select(
        *_SYMBOL_DAY_KEY,
        (F.col("trade_day") > F.lag("trade_day").over(symbol_window)).alias(
            "opens_day"
        ),
        *[
            (
                F.col(name) - F.zeroifnull(F.lag(name, max_rows).over(symbol_window))
            ).alias(name)
            for name in terms
        ],
    )
    statistics = [column for measure in values for column in _mean_and_stddev(measure)]
    return training_sums.filter("opens_day").select(
        *_SYMBOL_DAY_KEY, F.col("n_train").cast("int"), *statistics
    )


def _mean_and_stddev(measure: str) -> list[Column]:
    count = F.col("n_train")
    total = F.col(f"{measure}_sum")
    sum_squares = F.col(f"{measure}_squares")
    variance = F.try_divide(
        (count * sum_squares - total * total).cast("double"), count * (count - 1)
    )
    return [
        (total.cast("double") / (count * _SCALE_FACTORS[measure])).alias(
            f"{measure}_mean"
        ),
        (F.sqrt(variance) / _SCALE_FACTORS[measure]).alias(f"{measure}_std"),
    ]
