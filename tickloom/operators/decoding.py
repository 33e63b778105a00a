"""Strict decoding of JSON trade messages using only Spark expressions. Supports batch and streaming input.

A typed ``from_json`` is too permissive for a system of record: it accepts quoted numbers, coerces numbers
to strings and ignores trailing text. Instead, each field is first extracted as a string, which is null
unless the field has the expected JSON type, and is then cast and validated against the constraints of the
trade table. Messages in the publisher's standard format take a fast path through a single regular
expression; only the rest fall back to the slower JSON parser.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tickloom.schemas import TRADE_FIELDS

# The message fields in the publisher's order, with their JSON types. Only the label is optional.
MESSAGE_FIELDS = {
    "trade_id": "string",
    "timestamp": "string",
    "symbol": "string",
    "price": "number",
    "volume": "integer",
    "trade_type": "string",
    "total_value": "number",
    "is_anomaly": "label",
}

# Maximum length of each string field, in code points.
MAX_LENGTHS = {"trade_id": 255, "symbol": 10, "trade_type": 10}

_TIME_PATTERN = r"\A(?!0000)\d{4}-\d\d-\d\dT\d\d:\d\d:\d\d(\.\d{1,6})?\z"

_FAST_PATH_VALUE_PATTERNS = {
    "string": r'"([^"\\\x00-\x1f]*+)"',
    "number": r"(-?(?:0|[1-9]\d{0,18}+)(?:\.\d{1,18}+)?)",
    "integer": r"(-?(?:0|[1-9]\d{0,18}+))",
    "label": r"(true|false|null)",
}


def validate_trades(messages: DataFrame) -> DataFrame:
    """Add the eight typed trade fields and a ``reject_reason`` to messages.

    The reason is null for a valid message, and otherwise the first match among ``bad_json``,
    ``missing_field``, ``bad_type``, ``bad_time``, ``too_long`` and ``overflow``. Invalid payloads never raise.
    """
    # ``_texts`` holds the raw string of each field in order, followed by the parse error, if any.
    regex_fields = F.col("_plain")
    raw_fields = F.when(
        regex_fields[list(MESSAGE_FIELDS).index("price")] != "", regex_fields
    ).otherwise(_extract_fields_with_json_parser())
    validation_result = F.struct(*TRADE_FIELDS, _reject_reason().alias("reject_reason"))
    return (
        repartition_for_decoding(messages)
        .withColumn("_plain", _extract_fields_with_regex())
        .withColumn("_texts", raw_fields)
        .withColumns(_typed_fields())
        # The generator blocks predicate pushdown, so downstream filters do not parse the payload again.
        .select(*messages.columns, F.inline(F.array(validation_result)))
    )


def repartition_for_decoding(
    messages: DataFrame, scan: DataFrame | None = None
) -> DataFrame:
    """Repartition messages to the default parallelism, shuffling only if they have fewer partitions than that.

    A stream's partition count is unknown up front, so it is left as is unless a batch ``scan`` of its files is given.
    """
    parallelism = messages.sparkSession.sparkContext.defaultParallelism
    scan = messages if scan is None else scan
    return (
        messages.repartition(parallelism)
        if not scan.isStreaming and scan.rdd.getNumPartitions() < parallelism
        else messages
    )


def _extract_fields_with_regex() -> Column:
    """Extract the raw field strings of a standard-format message. All are empty for any other message."""
    *required_patterns, label_pattern = (
        f'"{name}": ?{_FAST_PATH_VALUE_PATTERNS[json_type]}'
        for name, json_type in MESSAGE_FIELDS.items()
    )
    message_pattern = (
        rf"\{{{', ?'.join(required_patterns)}(?:, ?{label_pattern})?\}}\n?"
    )
    replacement = '"'.join(f"${group}" for group in range(1, len(MESSAGE_FIELDS) + 1))
    return F.split(
        F.regexp_replace("payload", rf"(?s)\A(?:{message_pattern}|.*+)\z", replacement),
        '"',
    )


def _extract_fields_with_json_parser() -> Column:
    """Extract the raw field strings and the parse error, if any, from an arbitrary payload.

    Each ``transform`` runs over a single-element array, only to bind a reused value to a name.
    """
    types_sql = ", ".join(
        f"schema_of_variant(doc.{name}) AS {name}" for name in MESSAGE_FIELDS
    )
    raw_fields_sql = ", ".join(
        _field_text_sql(name, json_type) for name, json_type in MESSAGE_FIELDS.items()
    )
    required_fields = [
        name for name, json_type in MESSAGE_FIELDS.items() if json_type != "label"
    ]
    has_missing_field = " OR ".join(
        f"coalesce(p.types.{name}, 'VOID') = 'VOID'" for name in required_fields
    )
    # Variant parsing rejects nested objects with duplicate keys. That is a type error, as the JSON may still be valid.
    fallback_has_missing_field = " OR ".join(
        f"loose.{name} IS NULL" for name in required_fields
    )
    fallback_error_sql = f"CASE WHEN loose IS NULL THEN 'bad_json' WHEN {fallback_has_missing_field} THEN 'missing_field' ELSE 'bad_type' END"
    error_sql = f"""CASE WHEN p.doc IS NULL THEN transform({_strict_json_object_sql("string")}, loose -> {fallback_error_sql})[0]
                     WHEN {has_missing_field} THEN 'missing_field' END"""

    object_sql = _strict_json_object_sql("variant")
    parsed_sql = f"transform({object_sql}, doc -> struct(doc AS doc, struct({types_sql}) AS types))"
    return F.expr(
        f"transform({parsed_sql}, p -> array({raw_fields_sql}, {error_sql}))[0]"
    )


def _strict_json_object_sql(field_type: str) -> str:
    """Build SQL for a single-element array: the payload's fields if it is exactly one strict JSON object, else null.

    The parser ignores trailing text, so the payload is wrapped in an envelope. A crafted payload could close the
    envelope itself, so the parser must also reach a trailing sentinel: the payload's own hash, which cannot be forged.
    """
    fields_ddl = ", ".join(f"{name}: {field_type}" for name in MESSAGE_FIELDS)
    envelope = f"""from_json(
        concat('{{"body":[', payload, '],"complete":true}}'),
        'body array<struct<{fields_ddl}>>, complete boolean, broken string',
        map('allowSingleQuotes', 'false', 'allowNonNumericNumbers', 'false', 'columnNameOfCorruptRecord', 'broken'))"""
    sentinel = "sha2(payload, 256)"
    is_single_value = f"""get_json_object(concat('[', payload, ',"', {sentinel}, '"]'), '$[1]') = {sentinel}"""
    is_valid = (
        f"e.broken IS NULL AND e.complete AND size(e.body) = 1 AND {is_single_value}"
    )
    return f"transform(array({envelope}), e -> IF({is_valid}, e.body[0], NULL))"


def _field_text_sql(name: str, json_type: str) -> str:
    """Build SQL to extract a field of the parsed message ``p`` as a string, or null if its JSON type is wrong."""
    actual_type = f"p.types.{name}"
    value = f"p.doc.{name}"
    text = f"try_cast({value} AS string)"

    def reparse_as(data_type: str) -> str:
        return f"string(from_json(payload, '{name} {data_type}').{name})"

    cases = {
        "string": f"WHEN {actual_type} = 'STRING' THEN {text}",
        # Variants store scientific notation as doubles. Reparse as a decimal where precision loss could affect cents.
        "number": f"""
            WHEN {actual_type} = 'DOUBLE' AND abs(try_cast({value} AS double)) BETWEEN 1e-3 AND 1e14
                THEN {reparse_as("decimal(38,2)")}
            WHEN {actual_type} IN ('BIGINT', 'DOUBLE') OR {actual_type} LIKE 'DECIMAL%' THEN {text}""",
        # Beyond 64 bits, only the raw text distinguishes an integer from a number with a decimal point or exponent.
        "integer": f"""
            WHEN {actual_type} = 'BIGINT' THEN {text}
            WHEN {actual_type} = 'DOUBLE' OR {actual_type} LIKE 'DECIMAL%'
                THEN regexp_substr({reparse_as("string")}, '^-?[0-9]+$')""",
        "label": f"""
            WHEN {actual_type} IS NULL THEN 'false'
            WHEN {actual_type} = 'VOID' THEN 'null'
            WHEN {actual_type} = 'BOOLEAN' THEN {text}""",
    }
    return f"CASE {cases[json_type]} END"


def _typed_fields() -> dict[str, Column]:
    raw_fields = {
        name: F.expr(f"_texts[{index}]") for index, name in enumerate(MESSAGE_FIELDS)
    }
    raw_ts = raw_fields["timestamp"]
    return {
        "trade_id": raw_fields["trade_id"],
        "trade_ts": F.when(
            raw_ts.rlike(_TIME_PATTERN),
            F.concat(raw_ts, F.lit("Z")).try_cast("timestamp"),
        ),
        "symbol": raw_fields["symbol"],
        "price": raw_fields["price"].try_cast("decimal(10,2)"),
        "volume": raw_fields["volume"].try_cast("int"),
        "trade_type": raw_fields["trade_type"],
        "total_value": raw_fields["total_value"].try_cast("decimal(15,2)"),
        "is_anomaly": F.when(
            raw_fields["is_anomaly"] != "null", raw_fields["is_anomaly"] == "true"
        ),
    }


def _reject_reason() -> Column:
    has_bad_type = " OR ".join(
        f"_texts[{index}] IS NULL" for index in range(len(MESSAGE_FIELDS))
    )
    is_too_long = " OR ".join(
        f"length({name}) > {limit}" for name, limit in MAX_LENGTHS.items()
    )
    return F.expr(f"""coalesce(
        get(_texts, {len(MESSAGE_FIELDS)}),
        CASE WHEN {has_bad_type} THEN 'bad_type'
             WHEN trade_ts IS NULL THEN 'bad_time'
             WHEN {is_too_long} THEN 'too_long'
             WHEN price IS NULL OR volume IS NULL OR total_value IS NULL THEN 'overflow'
        END)""")
