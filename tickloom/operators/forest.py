"""Per-symbol isolation forests. Spark partitions and sorts the data; NumPy trains and scores within each task."""

from collections.abc import Mapping, Sequence
from dataclasses import asdict, dataclass

from pyspark import cloudpickle
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tickloom.operators import features, forest_tasks
from tickloom.operators.features import LOOKBACK_ROWS, feature_list
from tickloom.operators.joins import lookup_join
from tickloom.operators.slices import IS_OVERLAP_COL, SLICE_COL, Slices
from tickloom.schemas import BASELINE_FIELDS, EVENT_TIME_ORDER, TRAINED_MODEL_SCHEMA

# Pickle by value so that executors need only NumPy and PyArrow installed, not this library.
cloudpickle.register_pickle_by_value(forest_tasks)

_FOREST, _PARAMS = "_forest", "_params"
_MAX_PUSHDOWN_SYMBOLS = 1_000


@dataclass(frozen=True)
class ForestSettings:
    """Forest hyperparameters. ``contamination`` is the fraction of training rows that the threshold should flag."""

    contamination: float = 0.05
    n_trees: int = 100
    max_samples: int = 256
    seed: int = 42

    def __post_init__(self):
        if not 0 < self.contamination <= 0.5:
            raise ValueError(
                f"Contamination must lie in (0, 0.5], not {self.contamination}."
            )


def fit_isolation_forest(
    training_set: DataFrame, settings: ForestSettings = ForestSettings()
) -> DataFrame:
    """Fit one model per symbol in the training set: baseline, scaler, forest and threshold.

    A training set has a bounded number of rows per symbol, so each symbol always fits in one task. The random
    draws depend only on the seed and the symbol.
    """
    hyperparams = asdict(settings)
    return (
        features.with_training_features(training_set)
        .select("symbol", "row_no", *EVENT_TIME_ORDER, feature_list().alias("features"))
        .groupBy("symbol")
        .applyInArrow(
            lambda rows: forest_tasks.fit_symbol_model(rows, **hyperparams),
            TRAINED_MODEL_SCHEMA,
        )
    )


def score_isolation_forest(
    trades: DataFrame,
    models: DataFrame,
    order_by: Sequence[str] = EVENT_TIME_ORDER,
    newest_first: bool = False,
    params: Sequence[str] = ("threshold", *BASELINE_FIELDS),
    row_count: int | None = None,
) -> DataFrame:
    """Add a ``score`` and the given model ``params`` to each trade, dropping trades without a model.

    Features are computed over each symbol's trades sorted by ``order_by``, whose first column must not be null.
    If the trades are already filtered, pass their ``row_count``, or an upper bound, to avoid an extra pass.
    """
    return _score(trades, models, order_by, {"score": newest_first}, params, row_count)


def score_forward_and_backward(trades: DataFrame, models: DataFrame) -> DataFrame:
    """Like :func:`score_isolation_forest`, with a ``forward_score`` and a newest-first ``backward_score``."""
    return _score(
        trades,
        models,
        EVENT_TIME_ORDER,
        {"backward_score": True, "forward_score": False},
        ["threshold"],
    )


def _score(
    trades: DataFrame,
    models: DataFrame,
    order_by: Sequence[str],
    newest_first: Mapping[str, bool],
    params: Sequence[str],
    row_count: int | None = None,
) -> DataFrame:
    """Add one score column per entry of ``newest_first``, in a single shuffle and without broadcasting the forests.

    Each model is replicated as one extra row into every slice that contains its symbol. That row's trade
    fields are null, so it sorts before the symbol's trades and the rolling features ignore it. The window
    forward-fills the small ``params`` struct onto the trades, while the forest is sent to Python only once.
    """
    if row_count is None:
        trades = filter_modelled_trades(trades, models)
    slices = Slices.of(
        trades,
        ["symbol", *order_by],
        before=0 if all(newest_first.values()) else LOOKBACK_ROWS,
        after=LOOKBACK_ROWS if any(newest_first.values()) else 0,
        row_count=row_count,
    )
    # Use an empty array rather than null: Spark takes quadratic time to serialize consecutive null arrays to Python.
    trade_rows = slices.assign(trades).withColumn(
        _FOREST, F.array().cast("array<array<double>>")
    )
    model_rows = slices.copy_to_holders(_model_rows(models, params), "symbol")
    rows = slices.gather(trade_rows.unionByName(model_rows, allowMissingColumns=True))

    for name, descending in newest_first.items():
        trade_order = features.sort_order(order_by, descending)
        window = Window.partitionBy("symbol", SLICE_COL).orderBy(*trade_order)
        filled_params = F.first(_PARAMS).over(
            window.rowsBetween(Window.unboundedPreceding, 0)
        )
        rows = features.with_features(rows, window, name, **{_PARAMS: filled_params})

    # Marked nondeterministic to block pushdown of later filters, which could drop a model row before scoring.
    score_udf = F.arrow_udf(forest_tasks.score_batches, "double").asNondeterministic()
    score_cols = [
        score_udf(F.xxhash64("symbol"), _FOREST, feature_list(name)).alias(name)
        for name in newest_first
    ]
    return (
        rows.filter(~F.col(IS_OVERLAP_COL) & F.col(_PARAMS).isNotNull())
        # This matches the last window's ordering, so Spark does not plan another sort.
        .sortWithinPartitions("symbol", SLICE_COL, *trade_order)
        .select(*trades.columns, *score_cols, f"{_PARAMS}.*")
        .dropna(subset=list(newest_first))
    )


def filter_modelled_trades(trades: DataFrame, models: DataFrame) -> DataFrame:
    """Drop trades without a model at read time, using a pushed-down IN filter, or a join if there are many symbols."""
    symbols = [
        row.symbol
        for row in models.select("symbol")
        .orderBy("symbol")
        .take(_MAX_PUSHDOWN_SYMBOLS + 1)
    ]
    if len(symbols) <= _MAX_PUSHDOWN_SYMBOLS:
        return trades.filter(F.col("symbol").isin(symbols))
    return lookup_join(trades, models.select("symbol"), "symbol").select(
        *trades.columns
    )


def _model_rows(models: DataFrame, params: Sequence[str]) -> DataFrame:
    forest_sql = ", ".join(
        f"CAST({part} AS array<double>)" for part in forest_tasks.MODEL_PARTS
    )
    return models.selectExpr(
        "symbol",
        f"array({forest_sql}) AS {_FOREST}",
        f"struct({', '.join(params)}) AS {_PARAMS}",
        f"false AS {IS_OVERLAP_COL}",
    )
