"""URL allowlist and blocklist matching, using an equi-join regardless of list size.

Each URL is expanded into candidate expressions, each a host suffix followed by a path prefix. Candidates are joined
to the rules on the first four bytes of their SHA-256 hash, and each match is verified against the full digest.
"""

from collections.abc import Iterable
from string import ascii_lowercase, ascii_uppercase

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tickloom.llm.corpus import bind
from tickloom.operators.joins import lookup_join
from tickloom.session import materialize

ALLOW, BLOCK = "allow", "block"
MAX_RULE_LENGTH = 8_192

_HOST_AND_PATH_PATTERN = r"://([^/?#]*)([^?#]*)"


def create_rules_df(
    spark: SparkSession, rules: Iterable[tuple[str, str, str]]
) -> DataFrame:
    """Build the rules DataFrame for :func:`apply_url_rules` from a short list of ``(verdict, host, path)`` tuples."""
    rows = F.array(*[F.struct(*map(F.lit, rule)) for rule in rules])
    typed_rows = rows.cast("array<struct<verdict: string, host: string, path: string>>")
    return spark.range(0, 1, 1, 1).select(F.inline(typed_rows))


def apply_url_rules(
    pages: DataFrame,
    rules: DataFrame,
    default: str = ALLOW,
    prefix_bytes: int = 4,
    canonical: bool = False,
) -> DataFrame:
    """Return each page's ``page_id``, ``host``, ``path``, best matching ``rule`` (or null), ``verdict`` and ``url``.

    ``rules`` has ``verdict``, ``host`` and ``path`` columns. A rule matches its host and all subdomains when its path
    is a prefix of the URL's path. The longest rule takes precedence, with ties broken by longer host and then block
    over allow. Unmatched URLs get the ``default`` verdict. A null rule path is treated as empty, and rules without a
    host or verdict are ignored.

    The host is parsed from the first ``://`` to the next ``/``, ``?`` or ``#``, with ASCII letters lowercased. The path
    extends from there to ``?`` or ``#``. Both are empty if the URL is null or has no ``://``.

    No other normalization is applied unless ``canonical`` is set, which stops equivalent URLs from bypassing a rule.
    It strips user info, the port and trailing dots from the host. The path then starts with ``/``, has its percent
    escapes decoded if all are well formed, and has empty, ``.`` and ``..`` segments resolved. Rules must already be
    in this canonical form.

    Rows are deduplicated on ``page_id`` and ``url``, treating nulls as equal. Other columns are ignored.
    """
    if default not in (ALLOW, BLOCK) or not 1 <= prefix_bytes <= 7:
        raise ValueError(
            "The default must be allow or block, and a hash prefix takes 1 to 7 bytes."
        )
    rules = materialize(_normalize_rules(rules))
    depths, signed_lengths = _get_rule_depths_and_lengths(rules)

    host, path = (
        F.regexp_extract(F.coalesce("url", F.lit("")), _HOST_AND_PATH_PATTERN, group)
        for group in (1, 2)
    )
    host = _ascii_lower(host)
    if canonical:
        host, path = _canonicalize_host(host), F.when(
            host != "", _canonicalize_path(path)
        ).otherwise(path)
    urls = pages.select("page_id", F.col("url").cast("string"))
    expressions = (
        urls.select("*", _path_prefixes(path, signed_lengths).alias("paths"))
        .withColumn("host", F.explode(_host_suffixes(host, depths)))
        .withColumn("path", F.explode("paths"))
    )
    precedence = F.struct(
        F.length(F.concat("host", "path")),
        F.length("host"),
        "verdict",
        F.concat("host", "path").alias("rule"),
    )
    url_hashes = _hash_expressions(expressions, prefix_bytes).select(
        "page_id", "url", "prefix", "digest"
    )
    rule_hashes = _hash_expressions(rules, prefix_bytes).select(
        "prefix", F.col("digest").alias("listed"), precedence.alias("fit")
    )
    # Digests have equal length, so startswith tests equality. With "=", Spark would add them to the join key.
    matches = lookup_join(url_hashes, rule_hashes, "prefix").filter(
        F.startswith("digest", "listed")
    )

    urls_and_matches = urls.unionByName(
        matches.select("page_id", "url", "fit"), allowMissingColumns=True
    )
    best_matches = urls_and_matches.groupBy("page_id", "url").agg(
        F.max("fit").alias("fit")
    )
    verdict = F.coalesce("fit.verdict", F.lit(default)).alias("verdict")
    return best_matches.select(
        "page_id", host.alias("host"), path.alias("path"), "fit.rule", verdict, "url"
    )


def _ascii_lower(text: Column) -> Column:
    return F.translate(text, ascii_uppercase, ascii_lowercase)


def _canonicalize_host(host: Column) -> Column:
    return F.rtrim(
        F.regexp_replace(F.substring_index(host, "@", -1), r":[0-9]*\z", ""), F.lit(".")
    )


def _canonicalize_path(path: Column) -> Column:
    def apply_segment(current: Column, segment: Column) -> Column:
        parent = F.regexp_replace(current, r"/[^/]*\z", "")
        child = F.concat(current, F.lit("/"), segment)
        return (
            F.when(segment.isin("", "."), current)
            .when(segment == "..", parent)
            .otherwise(child)
        )

    def resolve_segments(segments: Column) -> Column:
        trailing_slash = F.when(
            F.element_at(segments, -1).isin("", ".", ".."), "/"
        ).otherwise("")
        return F.concat(F.aggregate(segments, F.lit(""), apply_segment), trailing_slash)

    # Escape plus signs first: the decoder assumes form encoding and would turn them into spaces.
    decoded = F.try_url_decode(F.replace(path, F.lit("+"), F.lit("%2B")))
    return bind(F.split(F.coalesce(decoded, path), "/"), resolve_segments)


def _normalize_rules(rules: DataFrame) -> DataFrame:
    complete_rules = rules.filter((F.col("host") != "") & F.col("verdict").isNotNull())
    host = _ascii_lower(F.col("host"))
    path = F.coalesce("path", F.lit(""))
    return complete_rules.select(
        "verdict", host.alias("host"), path.alias("path")
    ).distinct()


def _get_rule_depths_and_lengths(rules: DataFrame) -> tuple[Column, Column]:
    """Validate the rules and return their distinct host label counts and path lengths.

    A length is negated if the path ends in a slash. URLs are expanded only to these depths and lengths, so even a
    very long URL yields few expressions without missing a rule.
    """
    signed_length = F.when(F.col("path").endswith("/"), -F.length("path")).otherwise(
        F.length("path")
    )
    is_valid = (
        F.col("verdict").isin(ALLOW, BLOCK)
        & ~F.col("host").contains("/")
        & F.col("path").rlike(r"^(/|\z)")
        & (F.length("host") + F.length("path") <= MAX_RULE_LENGTH)
    )
    size_aggs = [
        F.collect_set(F.when(is_valid, size))
        for size in (F.size(F.split("host", r"\.")), signed_length)
    ]
    invalid_rule, *size_sets = rules.agg(
        F.min(F.when(~is_valid, F.concat_ws(" ", "verdict", "host", "path"))),
        *size_aggs,
    ).first()
    if invalid_rule:
        raise ValueError(
            f"Not a verdict, a host and a path of up to {MAX_RULE_LENGTH} characters: {invalid_rule}"
        )
    depths, signed_lengths = (
        F.lit(sorted(values)).cast("array<int>") for values in size_sets
    )
    return depths, signed_lengths


def _host_suffixes(host: Column, depths: Column) -> Column:
    def build_suffixes(labels: Column) -> Column:
        valid_depths = F.filter(depths, lambda depth: depth <= F.size(labels))
        return F.transform(
            valid_depths,
            lambda depth: F.array_join(F.slice(labels, -depth, depth), "."),
        )

    return bind(F.split(host, r"\."), build_suffixes)


def _path_prefixes(path: Column, signed_lengths: Column) -> Column:
    def build_prefixes(path: Column) -> Column:
        def can_match(length: Column) -> Column:
            return F.when(length < 0, F.substring(path, -length, 1) == "/").otherwise(
                length <= F.length(path)
            )

        return F.transform(
            F.filter(signed_lengths, can_match),
            lambda length: F.left(path, F.abs(length)),
        )

    return bind(path, build_prefixes)


def _hash_expressions(expressions: DataFrame, prefix_bytes: int) -> DataFrame:
    hashed = expressions.withColumn("hex", F.sha2(F.concat("host", "path"), 256))
    prefix = F.conv(F.substring("hex", 1, 2 * prefix_bytes), 16, 10).cast("bigint")
    return hashed.withColumns(
        {"prefix": F.coalesce(prefix, F.lit(0)), "digest": F.unhex("hex")}
    )
