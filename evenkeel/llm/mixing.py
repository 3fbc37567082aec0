"""Mix data sources to target weights using weighted sampling without replacement.

Each source is first repeated for as many full epochs as fit its target. The remainder is sampled
in order of exponential keys divided by document quality (Efraimidis and Spirakis, 2006), which
favours higher-quality documents. Prefix sums are partitioned by key range rather than one task per
source, and yield one cutoff key per source. Applying a mix therefore does not shuffle the texts.
"""

from collections.abc import Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count_if,
    explode,
    floor,
    greatest,
    isnotnull,
    isnull,
    least,
    length,
    lit,
    log1p,
    nanvl,
    regexp_count,
    regexp_replace,
    sequence,
    struct,
    try_divide,
    when,
)

from evenkeel.functions.draws import DEFAULT_SEED, random_fraction
from evenkeel.operators.joins import lookup_join
from evenkeel.operators.running import with_running_sums
from evenkeel.plans.lineage import materialize

WORD_PATTERN = r"[^\x20\x09-\x0D]+"

# Minimum quality weight; null, NaN and smaller weights are clamped to this value.
MIN_QUALITY = 0.01

# Matches anything except lowercase or caseless letters, spaces and basic punctuation.
_NON_PROSE_PATTERN = r"[^a-z .,\n\p{Ll}\p{Lo}\p{M}]+"


@dataclass(frozen=True)
class MixConfig:
    """Configuration for source mixing.

    ``weights`` maps source names to weights; unlisted sources get zero. If it is a sequence, it is
    cycled over the sources in code point order, nulls last. The total word budget is ``budget``
    times the corpus word count. Each target is capped at ``max_epochs`` times the source size, and
    the excess is redistributed to the other sources by weight.
    """

    weights: Mapping[str | None, float] | Sequence[float] = (5, 2, 1)
    budget: float = 1.5
    max_epochs: int = 2
    seed: int = DEFAULT_SEED


def prose_ratio(text: Column) -> Column:
    """Cheaply estimate quality as the fraction of text that is not uppercase, digits or symbols."""
    return try_divide(
        length(regexp_replace(text, _NON_PROSE_PATTERN, "")), length(text)
    )


def plan_mix(
    docs: DataFrame, config: MixConfig = MixConfig(), quality: Column | None = None
) -> DataFrame:
    """Compute how many times each row of ``docs`` appears in the mix.

    Returns ``doc_id``, ``size`` in words, ``source_size``, the source's ``target``, ``taken``
    (words sampled), ``source`` and ``n_copies``. Documents are never split, so a source misses its
    target by at most half a document. ``quality`` defaults to ``prose_ratio``. Null is treated as a
    separate source. Rows without words are never sampled, and duplicate rows are sampled together
    as one document.
    """
    sampling_df = materialize(
        docs.select("doc_id", *_sampling_columns(config, quality))
    )
    return lookup_join(
        sampling_df, _compute_source_quotas(sampling_df, config), "origin"
    ).select(
        "doc_id",
        "size",
        "source_size",
        "target",
        (col("size") * _n_copies()).alias("taken"),
        "origin.source",
        _n_copies().alias("n_copies"),
    )


def mix_sources(
    docs: DataFrame, config: MixConfig = MixConfig(), quality: Column | None = None
) -> DataFrame:
    """Build the mix described by ``plan_mix``, with one row per copy and a 1-based ``epoch``."""
    sampling_cols = _sampling_columns(config, quality)
    sampling_df = materialize(docs.select(*sampling_cols))
    rows = docs.select(struct("*").alias("row"), *sampling_cols)
    with_quotas = lookup_join(
        rows,
        _compute_source_quotas(sampling_df, config),
        "origin",
        count_keys_in=sampling_df,
    )
    epochs = when(_n_copies() > 0, sequence(lit(1), _n_copies()))
    copies = with_quotas.select("row", explode(epochs).alias("epoch"))
    return copies.withColumn("row", copies.row.withField("epoch", copies.epoch)).select(
        "row.*"
    )


def _sampling_columns(config: MixConfig, quality: Column | None) -> list[Column]:
    """Build ``origin`` (a null-safe source join key), ``size`` and the nullable sampling ``key``."""
    text = coalesce(col("text"), lit(""))
    source = col("source").cast("string")
    weight = (prose_ratio(text) if quality is None else quality).cast("double")
    weight = greatest(nanvl(weight, lit(0.0)), lit(MIN_QUALITY))
    exponential = -log1p(-random_fraction(config.seed, "mix", "doc_id", text))
    return [
        struct(isnull(source).alias("is_null"), source.alias("source")).alias("origin"),
        regexp_count(text, lit(WORD_PATTERN)).cast("long").alias("size"),
        when(text.rlike(WORD_PATTERN), exponential / weight).alias("key"),
    ]


def _n_copies() -> Column:
    is_sampled = coalesce(col("key") <= col("last_key"), lit(False))
    return when(isnotnull("key"), col("n_epochs") + is_sampled.cast("int")).otherwise(0)


def _compute_source_quotas(sampling_df: DataFrame, config: MixConfig) -> DataFrame:
    """Compute each source's size, target, full epoch count and cutoff key for the partial epoch."""
    sources = _targets(sampling_df, config)
    n_epochs = coalesce(floor(try_divide("target", "source_size")), lit(0)).cast("int")
    sources = sources.withColumn("n_epochs", n_epochs)
    key_sizes = sampling_df.groupBy("origin", "key").agg(F.sum("size").alias("size"))
    running_totals = with_running_sums(key_sizes, ["origin", "key"], words=col("size"))
    midpoint = col("running_words") - col("words_before") - col("size") / 2
    cutoff_keys = (
        lookup_join(running_totals, sources, "origin", count_keys_in=sampling_df)
        .filter(midpoint <= col("target") - col("n_epochs") * col("source_size"))
        .groupBy("origin")
        .agg(F.max("key").alias("last_key"))
    )
    return materialize(sources.join(cutoff_keys, "origin", "left"))


def _targets(sampling_df: DataFrame, config: MixConfig) -> DataFrame:
    size = col("source_size")
    source_sizes = sampling_df.groupBy("origin").agg(F.sum("size").alias("source_size"))
    sources = materialize(
        with_running_sums(source_sizes, ["origin"], words=size).select(
            "origin",
            "source_size",
            (col("running_words") - size).alias("words_before"),
            _source_weight(config, col("origin.source"), col("place") - 1).alias(
                "weight"
            ),
        )
    )
    cap = (size * config.max_epochs).cast("double")
    allocation = _allocate_budget(sources, cap, config.budget)
    return sources.withColumn("target", least(cap, allocation))


def _source_weight(config: MixConfig, source: Column, position: Column) -> Column:
    if isinstance(config.weights, Mapping):
        weight_exprs = (
            when(source.eqNullSafe(name), float(w))
            for name, w in config.weights.items()
        )
        return coalesce(*weight_exprs, lit(0.0))
    return lit(list(map(float, config.weights)))[
        (position % len(config.weights)).cast("int")
    ]


def _allocate_budget(sources: DataFrame, cap: Column, budget: float) -> Column:
    """Allocate the budget by weight, redistributing the excess from capped sources."""
    weight = col("weight")
    allocation, prev_n_capped = lit(0.0), -1
    while True:
        is_capped = allocation >= cap
        n_capped, remaining_words, remaining_weight = sources.agg(
            count_if(is_capped),
            F.sum("source_size") * budget - F.sum(when(is_capped, cap).otherwise(0.0)),
            F.sum(when(~is_capped, weight)),
        ).first()
        if n_capped <= prev_n_capped or not remaining_weight:
            return allocation
        allocation = weight * remaining_words / remaining_weight
        prev_n_capped = n_capped
