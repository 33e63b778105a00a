"""Row-by-row Python reference implementation of the anomaly detector, used to verify the Spark operators."""

import math
import statistics
from collections import defaultdict
from fractions import Fraction


def by_symbol(trades, order_by=("trade_ts", "trade_id"), newest_first=False):
    trades_by_symbol = defaultdict(list)
    for trade in sorted(
        trades, key=lambda row: [row[name] for name in order_by], reverse=newest_first
    ):
        trades_by_symbol[trade["symbol"]].append(trade)
    return trades_by_symbol


def features(trades):
    """Compute the 13-element feature vector for each of a single symbol's ordered trades."""
    vectors = []
    for i, trade in enumerate(trades):
        window = trades[max(0, i - 9) : i + 1]
        prices, volumes = (
            [Fraction(row[name]) for row in window] for name in ("price", "volume")
        )
        mean_price = statistics.mean(prices)
        mean_volume = statistics.mean(volumes)
        vector = [
            prices[-1],
            volumes[-1],
            trade["total_value"],
            prices[-1] / prices[-2] - 1 if i and prices[-2] else 0,
            statistics.stdev(prices) if i else 0,
            volumes[-1] / volumes[-2] - 1 if i and volumes[-2] else 0,
            mean_volume,
            volumes[-1] / mean_volume if mean_volume else 0,
            trade["trade_ts"].hour,
            trade["trade_ts"].minute,
            statistics.mean(prices[-5:]),
            mean_price,
            (prices[-1] - mean_price) / mean_price if mean_price else 0,
        ]
        vectors.append([float(value) for value in vector])
    return vectors


def average_path_length(size):
    return (
        size - 1
        if size <= 2
        else 2 * (math.log(size - 1) + 0.5772156649) - 2 * (size - 1) / size
    )


def standardize(vector, model):
    return [
        (value - mean) / scale
        for value, mean, scale in zip(
            vector, model["feature_mean"], model["feature_scale"]
        )
    ]


def score(vector, model):
    point = standardize(vector, model)
    path_lengths = []
    for tree in model["trees"]:
        node = depth = 0
        while tree["left_child"][node] != -1:
            goes_left = point[tree["feature_index"][node]] <= tree["split_value"][node]
            node = tree["left_child" if goes_left else "right_child"][node]
            depth = depth + 1
        path_lengths.append(depth + average_path_length(tree["node_size"][node]))
    return -(
        2
        ** (-statistics.fmean(path_lengths) / average_path_length(model["sample_size"]))
    )


def fit_and_score_reference_forest(points, rng, n_trees=100):
    """Fit an isolation forest on ``points`` with the standard recursive algorithm and return their scores."""
    sample_size = min(256, len(points))

    def build_tree(rows, depth):
        ranges = [
            (feature, min(column), max(column))
            for feature, column in enumerate(zip(*rows))
        ]
        splittable_ranges = [
            (feature, low, high) for feature, low, high in ranges if low < high
        ]
        if not splittable_ranges or depth == math.ceil(math.log2(sample_size)):
            return lambda point: depth + average_path_length(len(rows))
        feature, low, high = rng.choice(splittable_ranges)
        split_value = rng.uniform(low, high)
        left = build_tree(
            [row for row in rows if row[feature] <= split_value], depth + 1
        )
        right = build_tree(
            [row for row in rows if row[feature] > split_value], depth + 1
        )
        return lambda point: (left if point[feature] <= split_value else right)(point)

    trees = [build_tree(rng.sample(points, sample_size), 0) for _ in range(n_trees)]
    mean_path_lengths = [
        statistics.fmean(tree(point) for tree in trees) for point in points
    ]
    return [
        -(2 ** (-length / average_path_length(sample_size)))
        for length in mean_path_lengths
    ]
