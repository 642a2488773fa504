"""Mix sources to target weights using hash-threshold sampling, without sorting documents."""

from collections.abc import Callable, Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tailmark.llm.documents import sanitize_text
from tailmark.llm.saved import CheckpointedTable, save
from tailmark.operators.skew import with_row_number

# Takes a DataFrame with one row per ``source`` and its row count, and adds a ``weight`` column.
Weighting = Callable[[DataFrame, int], DataFrame]

_HASH_BITS = 60


def fixed_weights(
    weights: Mapping[str | None, float], default: float = 0.0
) -> Weighting:
    """Return a weighting that looks up each source in ``weights``, falling back to ``default``."""

    def assign_weights(sources: DataFrame, _: int) -> DataFrame:
        rows = [(source, float(weight)) for source, weight in weights.items()]
        lookup = F.broadcast(
            sources.sparkSession.createDataFrame(rows, "name string, weight double")
        )
        return (
            sources.join(lookup, F.expr("source <=> name"), "left")
            .drop("name")
            .fillna(float(default), "weight")
        )

    return assign_weights


def cyclic_weights(weights: Sequence[float]) -> Weighting:
    """Return a weighting that assigns ``weights`` round-robin to sources in code point order, nulls last."""

    def assign_weights(sources: DataFrame, n_sources: int) -> DataFrame:
        numbered = with_row_number(
            sources.withColumn("all", F.lit(0)),
            ["all"],
            [F.asc_nulls_last("source")],
            n_sources,
        )
        index = ((F.col("place") - 1) % len(weights)).cast("int")
        return numbered.withColumn(
            "weight", F.lit([float(weight) for weight in weights])[index]
        ).drop("all", "place")

    return assign_weights


def plan_mix(docs: DataFrame, weighting: Weighting, **options: float) -> DataFrame:
    """Return each row's ``doc_id``, ``size`` in words, its source's ``source_size`` and ``target``, and ``copies``.

    ``budget`` times the total word count is allocated to sources by weight. Each target is capped at ``max_repeats``
    times the source size, and the excess is redistributed by weight. All documents in a source get the same base number
    of copies, plus one if their hash is below the source's threshold. Each source therefore lands within half a
    document of its target, results are deterministic for a given ``seed``, and a larger budget selects a superset.

    A null source is treated as a separate source. Null and empty texts have size 0. Duplicate rows all count towards
    sizes and get the same number of copies.
    """
    doc_sizes, quotas = _compute_quotas(docs, weighting, **options)
    joined = quotas.attach(doc_sizes, ["origin"], spread_by="draw")
    return joined.select(
        "doc_id", "size", "source_size", "target", _copy_count().alias("copies")
    )


def mix_sources(
    docs: DataFrame, weighting: Weighting, seed: int = 0, **options: float
) -> DataFrame:
    """Replicate each row according to ``plan_mix``, adding or replacing a 1-based ``copy`` column."""
    _, quotas = _compute_quotas(docs, weighting, seed=seed, **options)
    joined = quotas.attach(
        _with_sampling_hash(docs, seed, F.struct("*").alias("row")),
        ["origin"],
        spread_by="draw",
    )
    replicated = joined.filter(_copy_count() > 0).withColumn(
        "copy", F.explode(F.sequence(F.lit(1), _copy_count()))
    )
    return replicated.select(
        F.col("row").withField("copy", F.col("copy")).alias("row")
    ).select("row.*")


def _with_sampling_hash(
    docs: DataFrame, seed: int, *columns: Column | str
) -> DataFrame:
    """Select ``origin`` (the source in a struct, for null-safe joins), the sampling hash ``draw`` and ``columns``."""
    sampling_hash = F.shiftrightunsigned(
        F.xxhash64(F.lit(seed), F.col("doc_id").cast("long"), sanitize_text()),
        64 - _HASH_BITS,
    )
    return docs.select(
        F.struct("source").alias("origin"), sampling_hash.alias("draw"), *columns
    )


def _copy_count() -> Column:
    return F.col("passes") + (F.col("draw") < F.col("threshold")).cast("long")


def _compute_quotas(
    docs: DataFrame,
    weighting: Weighting,
    budget: float = 1.0,
    max_repeats: int = 3,
    seed: int = 0,
    bucket_bits: int = 12,
) -> tuple[DataFrame, CheckpointedTable]:
    """Return document sizes and per-source quotas: ``target``, full ``passes`` and the extra-copy ``threshold``."""
    word_count = F.regexp_count(sanitize_text(), F.lit(r"[^\x20\x09-\x0D]+")).cast(
        "long"
    )
    doc_sizes = save(
        _with_sampling_hash(docs, seed, "doc_id", word_count.alias("size"))
    ).rows
    sources = save(doc_sizes.groupBy("origin").agg(F.sum("size").alias("source_size")))
    weighted = save(
        weighting(sources.rows.select("*", "origin.source"), sources.n_rows)
    ).rows
    targets = weighted.select(
        "origin",
        "source_size",
        _allocate_target(weighted, budget, max_repeats).alias("target"),
    )
    passes = F.coalesce(F.floor(F.try_divide("target", "source_size")), F.lit(0))
    shortfall = F.col("target") - passes * F.col("source_size")
    quotas = save(
        targets.withColumns(
            {"passes": passes, "missing": shortfall, "threshold": F.lit(0).cast("long")}
        )
    )
    for width_bits in range(_HASH_BITS, 0, -bucket_bits):
        if quotas.rows.filter("missing > 0").isEmpty():
            break
        quotas = save(
            _refine_thresholds(
                doc_sizes, quotas, width_bits, max(width_bits - bucket_bits, 0)
            )
        )
    return doc_sizes, quotas


def _allocate_target(sources: DataFrame, budget: float, max_repeats: int) -> Column:
    """Allocate by water-filling: raise the words per unit weight until uncapped sources absorb the remaining budget."""
    cap = (max_repeats * F.col("source_size")).cast("double")
    weight = F.col("weight")
    words_per_weight, n_capped = 0.0, -1
    while True:
        is_capped = weight * words_per_weight > cap
        remaining_budget = F.sum(
            budget * F.col("source_size") - F.when(is_capped, cap).otherwise(0)
        )
        words_per_weight_expr = F.try_divide(
            remaining_budget, F.sum(F.when(~is_capped, weight))
        )
        [(next_n_capped, next_words_per_weight)] = sources.agg(
            F.count_if(is_capped), words_per_weight_expr
        ).collect()
        if next_n_capped <= n_capped or next_words_per_weight is None:
            return F.least(weight * words_per_weight, cap)
        words_per_weight = next_words_per_weight
        n_capped = next_n_capped


def _refine_thresholds(
    doc_sizes: DataFrame, quotas: CheckpointedTable, width_bits: int, step_bits: int
) -> DataFrame:
    """Split each source's boundary bucket and advance its threshold to the sub-bucket where the target is reached.

    A sub-bucket with a single hash value is included if that gets closer to the target. Either way, ``missing`` is
    then set to 0.
    """
    hash_offset = F.col("draw") - F.col("threshold")
    joined = quotas.attach(doc_sizes, ["origin"], spread_by="draw")
    boundary_docs = joined.filter(
        (F.col("missing") > 0) & hash_offset.between(0, 2**width_bits - 1)
    )
    histogram = boundary_docs.groupBy(
        *quotas.rows.columns, F.shiftright("draw", step_bits).alias("bucket")
    ).agg(
        F.sum("size").alias("words"),
        (F.min("draw") == F.max("draw")).alias("is_single"),
    )
    words_before = F.sum("words").over(
        Window.partitionBy("origin").orderBy("bucket")
    ) - F.col("words")
    target_buckets = histogram.withColumn(
        "missing", F.col("missing") - words_before
    ).filter("missing > 0 AND missing <= words")
    is_included = F.col("is_single") & (2 * F.col("missing") >= F.col("words"))
    refined_quotas = target_buckets.withColumns(
        {
            "threshold": F.shiftleft(
                F.col("bucket") + is_included.cast("long"), step_bits
            ),
            "missing": F.when(F.col("is_single"), 0.0).otherwise(F.col("missing")),
        }
    )
    return quotas.rows.filter("missing <= 0").unionByName(
        refined_quotas.select(*quotas.rows.columns)
    )
