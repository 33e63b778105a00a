"""Explicit schemas and column lists. The library never uses schema inference."""

TRADE_FIELDS = (
    "trade_id",
    "trade_ts",
    "symbol",
    "price",
    "volume",
    "trade_type",
    "total_value",
    "is_anomaly",
)

# Non-nullable columns of the trade table.
REQUIRED_FIELDS = tuple(name for name in TRADE_FIELDS if name != "is_anomaly")

# Columns that must be non-null for a trade to be aggregated or scored.
METRIC_INPUT_FIELDS = ("trade_ts", "symbol", "price", "volume", "total_value")

MESSAGE_ID_FIELDS = ("partition_id", "msg_offset")
ARRIVAL_ORDER = ("arrived_at", *MESSAGE_ID_FIELDS)
EVENT_TIME_ORDER = ("trade_ts", "trade_id")

METRIC_KEY = ("window_start", "window_end", "symbol")
METRIC_MEASURES = (
    "avg_price",
    "min_price",
    "max_price",
    "total_volume",
    "trade_count",
    "total_value",
)
METRIC_FIELDS = (*METRIC_KEY, *METRIC_MEASURES)

BASELINE_FIELDS = ("price_mean", "price_std", "volume_mean", "volume_std")

# Input features for the anomaly detector. Order matters: saved scalers and trees reference them by index.
FEATURES = (
    "price",
    "volume",
    "total_value",
    "price_change",
    "price_volatility",
    "volume_change",
    "volume_ma",
    "volume_ratio",
    "trade_hour",
    "trade_minute",
    "price_ma_5",
    "price_ma_10",
    "price_deviation_from_ma",
)

TRADE_SCHEMA = (
    "trade_id string, trade_ts timestamp, symbol string, price decimal(10,2), volume int, "
    "trade_type string, total_value decimal(15,2), is_anomaly boolean"
)
HISTORY_SCHEMA = f"{TRADE_SCHEMA}, row_id bigint, created_at timestamp"

ARRIVAL_SCHEMA = "partition_id bigint, msg_offset bigint, arrived_at timestamp"
MESSAGE_SCHEMA = f"{ARRIVAL_SCHEMA}, msg_key string, payload string"
FEED_SCHEMA = f"{ARRIVAL_SCHEMA}, {TRADE_SCHEMA}"
COMMIT_SCHEMA = (
    "group_name string, partition_id bigint, next_offset bigint, committed_at timestamp"
)

METRIC_KEY_SCHEMA = "window_start timestamp, window_end timestamp, symbol string"
METRIC_SCHEMA = (
    f"{METRIC_KEY_SCHEMA}, avg_price decimal(10,2), min_price decimal(10,2), max_price decimal(10,2), "
    "total_volume bigint, trade_count int, total_value decimal(20,2)"
)
STORED_METRIC_SCHEMA = f"row_id bigint, {METRIC_SCHEMA}, created_at timestamp"

TREE_SCHEMA = (
    "struct<feature_index: array<int>, split_value: array<double>, left_child: array<int>, "
    "right_child: array<int>, node_size: array<int>>"
)
MODEL_SCHEMA = (
    "symbol string, n_train int, contamination double, price_mean double, price_std double, "
    "volume_mean double, volume_std double, feature_mean array<double>, feature_scale array<double>, "
    f"sample_size int, threshold double, trees array<{TREE_SCHEMA}>"
)
# Adds training metadata: the number of training rows flagged by the threshold and the last trade used.
TRAINED_MODEL_SCHEMA = (
    f"{MODEL_SCHEMA}, flagged_rows int, last_trade_ts timestamp, last_trade_id string"
)

TRACKED_STOCK_SCHEMA = "symbol string, base_price decimal(10,2)"
