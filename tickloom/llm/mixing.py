"""Mix sources to target weights using Pareto order sampling (Rosén, 1997).

A source with a sampling rate of 2.4 contributes two copies of every document, plus a sample for the remaining 0.4.
The sample is stratified into classes of similar document size. Each class's sample size is fixed in advance, so the
sampled word count stays near the target even with skewed sizes, and the source's length distribution is preserved.
"""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tickloom.llm.corpus import (
    doc_id,
    group_key,
    deduplicate_by_id,
    uniform,
    join_findings,
    word_count,
)
from tickloom.operators.joins import lookup_join
from tickloom.operators.ordered import (
    running_count,
    running_sum,
    with_row_number,
    with_running_aggregates,
)
from tickloom.session import materialize

Weights = Mapping[str | None, float] | Sequence[float]

_CLASS_KEY = ("source_key", "size_class")
_CLASSES_PER_DOUBLING = 4
_LEAST_PRIORITY, _GREATEST_PRIORITY = 1e-12, 1e12


def plan_mix(
    documents: DataFrame,
    weights: Weights,
    budget_share: float = 1.0,
    max_copies: int = 3,
    priority: Column | None = None,
    seed: int = 42,
) -> DataFrame:
    """Compute how many copies of each document to include in the mix.

    Returns ``doc_id``, ``size``, ``source_size``, ``target``, ``taken``, ``source``, ``copies`` and ``inclusion``.

    Sizes are word counts. The budget is ``budget_share`` of the total word count, split across sources by ``weights``:
    either a mapping, where missing sources get weight 0, or a sequence assigned round-robin to the sources in code
    point order, nulls last. Each ``target`` is capped at ``max_copies`` times its ``source_size``, and the excess is
    redistributed to the other sources by weight.

    Within a size class, a document's ``inclusion`` probability for one extra copy is proportional to ``priority``
    (its size by default) and capped at 1. Documents that an explicit ``priority`` would put above 1 are always
    selected, and the rest of the sample is drawn from the others. ``copies`` is the resulting number of copies and
    ``taken`` is their total word count. The result depends on the rows and ``seed``, not on row order or partitioning.

    A null ``source`` is treated as a separate source. Null texts and texts with no words have size 0 and are never
    selected. Null or non-positive priorities get the lowest priority. Rows are deduplicated by id, keeping the longest
    text. Rows with a null id cannot be sampled and are dropped. Other columns are ignored.
    """
    if budget_share < 0 or max_copies < 1:
        raise ValueError(
            "The budget must not be negative, and a document must be allowed at least one copy."
        )
    documents = deduplicate_by_id(documents.filter(F.col("doc_id").isNotNull()))
    source = F.col("source").cast("string").alias("source")
    priority_columns = (
        [] if priority is None else [priority.cast("double").alias("priority")]
    )
    sizes = materialize(
        documents.select(
            doc_id(), source, word_count().alias("size"), *priority_columns
        )
    )
    raw_priority = (
        F.col("size") if priority is None else F.nanvl("priority", F.lit(0.0))
    )
    sizes = sizes.withColumns(
        {
            "source_key": group_key("source"),
            "size_class": F.ceil(F.log2(F.col("size") + 1) * _CLASSES_PER_DOUBLING),
            "priority": F.least(
                F.greatest(raw_priority, F.lit(_LEAST_PRIORITY)),
                F.lit(_GREATEST_PRIORITY),
            ),
        }
    )
    class_stats = sizes.groupBy("source_key", "source", "size_class").agg(
        F.count("*").alias("n_docs"),
        F.sum("size").alias("words"),
        # Sum as decimals so the total does not depend on row order.
        F.sum(F.col("priority").cast("decimal(28,12)"))
        .cast("double")
        .alias("all_priority"),
    )
    classes_desc = F.sort_array(
        F.collect_list(F.struct("size_class", "n_docs", "words", "all_priority")),
        asc=False,
    )
    sources = class_stats.groupBy("source_key", "source").agg(
        F.sum("words").alias("source_size"), classes_desc.alias("classes")
    )
    weighted_sources = materialize(_with_weights(materialize(sources), weights))
    quotas = materialize(
        _compute_class_quotas(_with_targets(weighted_sources, budget_share, max_copies))
    )

    candidates = lookup_join(sizes, quotas, *_CLASS_KEY, row_counts="n_docs")
    if priority is None:
        # Sizes within a class differ by at most 20%, so capping at 1 barely changes the sum of its probabilities.
        candidates = candidates.withColumn(
            "share", F.col("quota") * F.col("priority") / F.col("all_priority")
        )
    else:
        candidates = _with_inclusion_probabilities(materialize(candidates))
    inclusion = F.col("inclusion")
    draw = uniform("doc_id", F.lit(seed))
    rank = F.when(
        inclusion > 0, draw / (1 - draw) * (1 - inclusion) / inclusion
    ).otherwise(0.0)
    ranked = (
        candidates.withColumn("inclusion", F.least("share", F.lit(1.0)))
        .drop("share")
        .withColumn("rank", rank)
    )
    numbered = with_row_number(
        materialize(ranked), "place", ["rank", "doc_id"], _CLASS_KEY
    )
    extra_copy = (F.col("place") <= F.col("quota")).cast("int")
    plan = numbered.withColumn(
        "copies",
        F.when(F.col("size") > 0, F.col("whole_copies") + extra_copy).otherwise(0),
    )
    sampled_words = (F.col("copies") * F.col("size")).alias("taken")
    return plan.select(
        "doc_id",
        "size",
        "source_size",
        "target",
        sampled_words,
        "source",
        "copies",
        "inclusion",
    )


def apply_mix_plan(documents: DataFrame, plan: DataFrame) -> DataFrame:
    """Return one row per document copy in ``plan``, with all input columns and a 1-based ``copy_no``.

    Rows are first deduplicated by id, and rows with a null id are dropped. An existing ``copy_no`` is overwritten.
    """
    copy_counts = materialize(
        plan.filter(F.col("copies") > 0).select("doc_id", "copies")
    )

    def build_copy_numbers(plan_row: Column) -> dict[str, Column]:
        return {"copy_no": F.sequence(F.lit(1), plan_row["copies"])}

    numbered = join_findings(
        deduplicate_by_id(documents),
        copy_counts,
        copy_counts.count(),
        build_copy_numbers,
    )
    return numbered.withColumn("copy_no", F.explode("copy_no"))


def _with_weights(sources: DataFrame, weights: Weights) -> DataFrame:
    values = [
        float(weight)
        for weight in (weights.values() if isinstance(weights, Mapping) else weights)
    ]
    if not values or min(values) < 0:
        raise ValueError("There must be a weight, and none may be negative.")
    if isinstance(weights, Mapping):
        keys = F.array(
            *[group_key(F.lit(name).cast("string").alias("source")) for name in weights]
        )
        weight = F.try_element_at(
            F.map_from_arrays(keys, F.lit(values)), F.col("source_key")
        )
        return sources.withColumn("weight", F.coalesce(weight, F.lit(0.0)))
    numbered = with_row_number(sources, "place", [F.isnull("source"), "source"])
    return numbered.withColumn(
        "weight", F.lit(values)[(F.col("place") - 1) % len(values)]
    ).drop("place")


def _with_targets(
    sources: DataFrame, budget_share: float, max_copies: int
) -> DataFrame:
    """Add each source's ``target`` word count using non-iterative water-filling.

    Sources saturate in order of their cap-to-weight ratio. For each source, compute a candidate level (words per unit
    weight) assuming only the preceding sources are saturated. Every candidate is a lower bound on the true level and
    one is exact, so the maximum is the true level.
    """
    total_words, total_weight = (
        total or 0
        for total in sources.agg(F.sum("source_size"), F.sum("weight")).first()
    )
    cap = F.col("source_size") * max_copies
    weight = F.col("weight")
    running_totals = with_running_aggregates(
        sources.filter(weight > 0).select("source_key", "source_size", "weight"),
        [cap / weight, "source_key"],
        caps_so_far=running_sum(cap),
        weight_so_far=running_sum(weight),
    )
    remaining_words = total_words * budget_share - (F.col("caps_so_far") - cap)
    remaining_weight = F.greatest(
        total_weight - (F.col("weight_so_far") - weight), weight
    )
    level = (
        running_totals.agg(F.max(remaining_words / remaining_weight)).first()[0] or 0.0
    )
    return sources.withColumn("target", F.least(cap.cast("double"), weight * level))


def _compute_class_quotas(sources: DataFrame) -> DataFrame:
    """Compute the fixed sample size of each size class, carrying rounding error into the next shorter class."""
    rate = F.coalesce(F.try_divide("target", "source_size"), F.lit(0.0))

    def allocate_quota(acc: Column, stats: Column) -> Column:
        target_words = acc["owed"] + (rate - F.floor(rate)) * stats["words"]
        mean_size = stats["words"] / stats["n_docs"]
        quota = F.least(
            F.greatest(F.round(F.try_divide(target_words, mean_size)), F.lit(0)),
            stats["n_docs"],
        )
        quotas = F.array_append(acc["quotas"], quota.cast("bigint"))
        return F.struct(
            (target_words - quota * mean_size).alias("owed"), quotas.alias("quotas")
        )

    initial_state = F.struct(
        F.lit(0.0).alias("owed"), F.array().cast("array<bigint>").alias("quotas")
    )
    quotas = F.aggregate("classes", initial_state, allocate_quota)["quotas"]
    classes = F.inline(
        F.zip_with(
            "classes", quotas, lambda stats, quota: stats.withField("quota", quota)
        )
    )
    whole_copies = F.floor(rate).cast("int").alias("whole_copies")
    return sources.select("source_key", "source_size", "target", whole_copies, classes)


def _with_inclusion_probabilities(candidates: DataFrame) -> DataFrame:
    """Add ``share``: the priority, scaled so that a class's shares sum to its quota once each is capped at 1.

    For each document, compute a candidate scale assuming only higher-priority documents have probability 1. As in
    ``_with_targets``, every candidate scale is a lower bound and one is exact, so the maximum is the true scale.
    """
    running_totals = with_running_aggregates(
        candidates.select(
            *_CLASS_KEY,
            "priority",
            "doc_id",
            (F.col("n_docs") - F.col("quota")).alias("n_left_out")
        ),
        ["priority", "doc_id"],
        _CLASS_KEY,
        n_so_far=running_count(),
        priority_so_far=running_sum(F.col("priority")),
    )
    scale_bound = (F.col("n_so_far") - F.col("n_left_out")) / F.col("priority_so_far")
    scales = running_totals.groupBy(*_CLASS_KEY).agg(
        F.max(scale_bound).alias("scale"), F.count("*").alias("n_members")
    )
    joined = lookup_join(
        candidates, materialize(scales), *_CLASS_KEY, row_counts="n_members"
    )
    return joined.select(
        *candidates.columns, (F.col("priority") * F.col("scale")).alias("share")
    )
