"""Tests for message validation. All payloads are synthetic, and many are deliberately malformed."""

import json
import random
import re
from datetime import UTC, datetime
from decimal import ROUND_HALF_UP, Decimal

from tests.support import (
    create_df,
    make_message,
    generate_random_trades,
    collect_records,
    session_settings,
    trade,
    values,
)
from tickloom.operators.decoding import validate_trades
from tickloom.operators.messages import (
    decode_trades,
    encode_trades,
    ingest_counters,
    parse_published_trades,
)
from tickloom.schemas import MESSAGE_SCHEMA, TRADE_FIELDS

VALID_FIELDS = {
    "trade_id": '"T1"',
    "timestamp": '"2024-01-01T00:00:01.5"',
    "symbol": '"AAA"',
    "price": "10.25",
    "volume": "200",
    "trade_type": '"BUY"',
    "total_value": "2050.0",
    "is_anomaly": "true",
}


def text(**overrides):
    """Build a payload, overriding fields with raw JSON tokens; ``None`` omits a field."""
    fields = {**VALID_FIELDS, **overrides}
    return (
        "{"
        + ", ".join(
            f'"{name}": {token}' for name, token in fields.items() if token is not None
        )
        + "}"
    )


# Suffixes that could let a payload break out of the JSON envelope the decoder wraps it in.
ENVELOPE_FRAGMENTS = [
    "]}",
    '],"complete":true}',
    '],"complete":true} garbage',
    '],"x":[1',
    '],"body":[' + text(),
    ',"0"]',
]

PAYLOADS_BY_REASON = {
    None: [
        text(),
        f" \n{text()}\r\n",
        text(symbol='""', trade_type='"HOLD"', price="-3", volume="-2147483648"),
        text(symbol='"\\u00d6\\"\\n😀😀😀😀😀😀😀"', trade_id='"' + "x" * 255 + '"'),
        text(price="99999999.994", total_value="9.99999999999999e12", volume="-0"),
        text(price="1e-400", timestamp='"2024-02-29T23:59:59"'),
        text(route='{"price": "n/a", "price": [1, {}]}', Price="null", broken='"yes"'),
    ],
    "bad_json": [
        None,
        "",
        "null",
        "17",
        f"[{text()}]",
        text()[:-1],
        text() + "}",
        text() + " x",
        text() + text(),
        text() + "," + text(),
        *[text() + suffix for suffix in ENVELOPE_FRAGMENTS],
        text().replace('"', "'"),
        text(price="NaN"),
        text(price="01.5"),
        text(price="1."),
        text(symbol='"A\tB"'),
        text(note='"\\q"'),
        text(is_anomaly="true,"),
    ],
    "missing_field": [
        "{}",
        text(price=None, Price="1"),
        text(symbol="null"),
        text(volume=None, price='"x"'),
    ],
    "bad_type": [
        text(trade_id="1"),
        text(timestamp="1704067201"),
        text(price='"10.25"'),
        text(total_value='{"amount": 4}'),
        text(price='{"a": 1, "a": 2}'),
        text(volume='"200"'),
        text(volume="200.0"),
        text(volume="2e2"),
        text(is_anomaly="1"),
        text(is_anomaly='"true"', timestamp='"soon"'),
    ],
    "bad_time": [
        text(timestamp=f'"{timestamp}"', symbol='"MUCH TOO LONG"')
        for timestamp in [
            "",
            "2023-02-29T00:00:00",
            "0000-01-01T00:00:00",
            "2024-01-01T24:00:00",
            "2024-01-01T00:00:60",
            "2024-01-01 00:00:00",
            "2024-01-01T00:00:00Z",
            "2024-01-01T00:00:00.",
            "2024-01-01T00:00:00.1234567",
            "2024-01-01T00:00:00\\n",
        ]
    ],
    "too_long": [
        text(symbol='"ELEVENCHARS"', price="1e9"),
        text(trade_id='"' + "x" * 256 + '"'),
    ],
    "overflow": [
        text(price="99999999.995"),
        text(price="1e999999999"),
        text(total_value="-10000000000000"),
        text(volume="2147483648"),
        text(volume="9" * 25),
        text(volume="9" * 60),
    ],
}


def validate_payloads(spark, payloads):
    messages = create_df(
        spark,
        [make_message(offset, payload) for offset, payload in enumerate(payloads)],
        MESSAGE_SCHEMA,
    )
    return collect_records(validate_trades(messages).orderBy("msg_offset"))


def reference_decode(payload):
    """Decode a payload with Python's JSON parser and return the reject reason or the eight trade fields."""
    try:
        fields = json.loads(payload, parse_float=Decimal, parse_constant=int)
    except (TypeError, ValueError):
        return "bad_json"
    if not isinstance(fields, dict):
        return "bad_json"
    required_values = [fields.get(name) for name in list(VALID_FIELDS)[:-1]]
    trade_id, timestamp, symbol, price, volume, side, total = required_values
    label = fields.get("is_anomaly", False)
    if None in required_values:
        return "missing_field"
    allowed_types = [
        [str],
        [str],
        [str],
        [int, Decimal],
        [int],
        [str],
        [int, Decimal],
        [bool, type(None)],
    ]
    if any(
        type(value) not in types
        for value, types in zip([*required_values, label], allowed_types)
    ):
        return "bad_type"
    try:
        timestamp = datetime.fromisoformat(
            re.fullmatch(r"\d{4}-\d\d-\d\dT[012]\d:\d\d:\d\d(\.\d{1,6})?", timestamp)[0]
        )
    except (TypeError, ValueError):
        return "bad_time"
    if len(trade_id) > 255 or len(symbol) > 10 or len(side) > 10:
        return "too_long"
    price, total, half_cent = Decimal(price), Decimal(total), Decimal("0.005")
    if price.copy_abs() >= 10**8 - half_cent or total.copy_abs() >= 10**13 - half_cent:
        return "overflow"
    if not -(2**31) <= volume < 2**31:
        return "overflow"
    price, total = (
        amount.quantize(Decimal("0.01"), ROUND_HALF_UP) for amount in (price, total)
    )
    return [
        trade_id,
        timestamp.replace(tzinfo=UTC),
        symbol,
        price,
        volume,
        side,
        total,
        label,
    ]


def test_assigns_expected_reject_reasons(spark):
    cases = [
        (payload, reason)
        for reason, payloads in PAYLOADS_BY_REASON.items()
        for payload in payloads
    ]
    rows = validate_payloads(spark, [payload for payload, _ in cases])
    assert [(row["payload"], row["reject_reason"]) for row in rows] == cases


def test_fuzzed_payloads_match_reference_decoder(spark):
    rng = random.Random(7)
    seed_payloads = (
        [text()] * 10 + PAYLOADS_BY_REASON[None] + PAYLOADS_BY_REASON["bad_type"]
    )
    payloads = []
    for _ in range(20_000):
        payload = rng.choice(seed_payloads)
        for _ in range(rng.randint(0, 2)):
            position = rng.randrange(len(payload) + 1)
            insertion = rng.choice(["", *'0159.-+eE"\\,:{}[] \n\tx'])
            payload = (
                payload[:position] + insertion + payload[position + rng.randint(0, 1) :]
            )
        payloads.append(
            payload
            + "".join(rng.choices(ENVELOPE_FRAGMENTS, k=rng.choice([0] * 8 + [1, 2])))
        )
    for row in validate_payloads(spark, payloads):
        assert (
            row["reject_reason"] or [row[name] for name in TRADE_FIELDS]
        ) == reference_decode(row["payload"]), row


def test_decimal_literals_round_half_away_from_zero(spark):
    literals = [
        "1.005",
        "-1.005",
        "1.0049",
        "100.5e-2",
        "1.00499999999999999999e0",
        "1.004" + "9" * 50,
    ]
    prices = [
        row["price"]
        for row in validate_payloads(
            spark, [text(price=literal) for literal in literals]
        )
    ]
    assert prices == [
        Decimal(price) for price in ["1.01", "-1.01", "1.00", "1.01", "1.00", "1.00"]
    ]


def test_missing_label_defaults_to_false_and_null_label_is_preserved(spark):
    payloads = [
        text(is_anomaly=None),
        text(is_anomaly="null"),
        text(is_anomaly=None, route='{"is_anomaly": true}'),
    ]
    assert [row["is_anomaly"] for row in validate_payloads(spark, payloads)] == [
        False,
        None,
        False,
    ]


def test_trades_round_trip_in_non_utc_session_time_zone(spark):
    trades = [
        *generate_random_trades(200),
        trade('quote " and \\ \n', 0.000001, "ZÖ 😀"),
    ]
    with session_settings(spark, {"spark.sql.session.timeZone": "America/St_Johns"}):
        encoded = encode_trades(create_df(spark, trades))
        rows = [
            make_message(offset, row["payload"])
            for offset, row in enumerate(collect_records(encoded))
        ]
        expected = values(create_df(spark, trades), *TRADE_FIELDS)
        assert (
            values(decode_trades(create_df(spark, rows, MESSAGE_SCHEMA)), *TRADE_FIELDS)
            == expected
        )
        assert values(parse_published_trades(encoded), *TRADE_FIELDS) == expected


def test_encoding_recomputes_total_value_and_writes_null_labels(spark):
    input_trade = trade(
        "big",
        symbol="",
        price="99999999.99",
        volume=-(2**31),
        total_value=Decimal(1),
        is_anomaly=None,
    )
    [row] = collect_records(encode_trades(create_df(spark, [input_trade])))
    fields = json.loads(row["payload"], parse_float=Decimal)
    assert row["msg_key"] is None
    assert list(fields) == list(VALID_FIELDS)
    assert fields["total_value"] == input_trade["price"] * input_trade["volume"]
    assert fields["is_anomaly"] is None


def test_counters_include_duplicates_and_count_only_accepted_anomalies(spark):
    rows = [
        make_message(0, text()),
        make_message(0, text()),
        make_message(1, text(price=None)),
        make_message(2, None),
    ]
    counters = ingest_counters(validate_trades(create_df(spark, rows, MESSAGE_SCHEMA)))
    assert collect_records(counters) == [
        {"rows_read": 4, "accepted": 2, "labelled_anomalies": 2, "rejected": 2}
    ]
