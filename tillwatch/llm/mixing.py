"""Temperature mixing: reweight the sources of a corpus and sample a training stream from them.

A source with a share ``p`` of all tokens gets a weight proportional to ``p ** exponent``: 1 keeps
the natural distribution and 0 makes it uniform. Each source's documents are hashed into blocks, and
each epoch visits the blocks in a new permutation, until the source's token quota is reached.

The number of sources is unbounded, as only aggregates across sources are collected to the driver.
The documents themselves are not shuffled as long as the source table is small enough to broadcast.
"""

import math
from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Row, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    ceil,
    coalesce,
    col,
    count,
    explode,
    expr,
    greatest,
    lit,
    log2,
    pmod,
    regexp_count,
    sequence,
    struct,
    when,
    xxhash64,
)

from tillwatch.llm.tables import read_table, whole_text
from tillwatch.operators.joins import HotKeys, lookup_join
from tillwatch.operators.ordered import OrderedGroups, running_sum
from tillwatch.scratch import materialize

_BISECTIONS_PER_PASS = 6
_PASSES = 4
_DEFAULT_FLATTENING = 0.9


@dataclass(frozen=True)
class MixTarget:
    """Mixing parameters. If they conflict, ``max_epochs`` takes precedence over ``entropy``."""

    entropy: float | None = None
    """Target entropy of the weights in bits. Defaults to 90% of the way from natural to uniform."""
    max_epochs: float = 4.0
    """Maximum number of epochs over the smallest source, which limits upsampling."""
    budget: int | None = None
    """Number of tokens to sample. Defaults to the token count of the corpus."""
    block_tokens: int = 65_536
    seed: int = 0

    def __post_init__(self):
        if self.max_epochs <= 0 or self.block_tokens < 1 or (self.budget or 0) < 0:
            raise ValueError("max_epochs, block_tokens and budget must be positive")


def estimate_token_count(text: Column | str = "text") -> Column:
    """Estimate the token count without a tokenizer: the word count plus one end-of-text token."""
    return regexp_count(whole_text(text), lit(r"\S+")) + 1


def _evaluate_exponents(shares: DataFrame, exponents: list[float]) -> list[Row]:
    """Return the normalizer, weight entropy and maximum weight-to-share ratio for each exponent."""
    share = col("share")
    exponent = col("exponent")
    raw_weight = F.pow(share, exponent)
    normalizer = F.sum(raw_weight)
    entropy = log2(normalizer) - F.sum(raw_weight * exponent * log2(share)) / normalizer
    mixes = (
        shares.withColumn("exponent", explode(lit(exponents)))
        .groupBy("exponent")
        .agg(
            normalizer.alias("normalizer"),
            entropy.alias("entropy"),
            (F.max(raw_weight / share) / normalizer).alias("boost"),
        )
    )
    return sorted(mixes.collect())


def _bisect_exponent(shares: DataFrame, exceeds_limits: Callable[[Row], bool]) -> Row:
    """Return the mix with the smallest exponent in [0, 1] that is within limits, falling back to 1.

    Each pass over the sources evaluates every midpoint the next few bisection steps could visit.
    """
    low, high, steps = 0.0, 1.0, 2**_BISECTIONS_PER_PASS
    for _ in range(_PASSES):
        mixes = _evaluate_exponents(
            shares, [low + (high - low) * n / steps for n in range(steps + 1)]
        )
        index = next(
            (n for n, mix in enumerate(mixes) if not exceeds_limits(mix)), steps
        )
        if index == 0:
            break
        low, high = mixes[index - 1].exponent, mixes[index].exponent
    return mixes[index]


def compute_source_weights(
    token_counts: DataFrame, target: MixTarget = MixTarget()
) -> DataFrame:
    """Compute per-source ``weight`` and ``quota`` from rows of ``source`` and positive ``tokens``.

    Raises ValueError if even the natural distribution would exceed ``max_epochs``.
    """
    sources = materialize(
        token_counts.groupBy("source").agg(F.sum("tokens").alias("supply"))
    )
    mean_log_supply = F.sum(col("supply") * log2("supply")) / F.sum("supply")
    num_sources, total_tokens, natural_entropy = sources.agg(
        count("*"),
        coalesce(F.sum("supply"), lit(1)),
        log2(F.sum("supply")) - mean_log_supply,
    ).first()
    budget = total_tokens if target.budget is None else target.budget
    if num_sources and budget > target.max_epochs * total_tokens:
        raise ValueError(
            f"{total_tokens} tokens cannot fill {budget} in {target.max_epochs} epochs"
        )

    def exceeds_limits(mix: Row) -> bool:
        max_entropy = target.entropy
        if max_entropy is None:
            max_entropy = natural_entropy + _DEFAULT_FLATTENING * (
                math.log2(num_sources) - natural_entropy
            )
        return (
            mix.entropy > max_entropy + 1e-12
            or mix.boost * budget > target.max_epochs * total_tokens
        )

    shares = sources.withColumn("share", col("supply") / total_tokens)
    mix = (
        _bisect_exponent(shares, exceeds_limits)
        if num_sources
        else Row(exponent=1.0, normalizer=1.0)
    )
    weight = F.pow("share", lit(mix.exponent)) / mix.normalizer
    quota = F.round(weight * budget).cast("long")
    return shares.withColumns(
        {"exponent": lit(mix.exponent), "weight": weight, "quota": quota}
    )


def _block_order(epoch: Column, seed: int) -> Column:
    """Return the position of a row's block in an epoch. An odd stride permutes 2**n blocks."""
    hashes = (xxhash64(lit([seed, n]), "source", epoch) for n in range(2))
    stride, start = (pmod(value, "blocks") for value in hashes)
    return pmod(stride.bitwiseOR(1) * pmod("draw", "blocks") + start, "blocks")


def _with_epoch_cutoffs(
    token_counts: DataFrame, plan: DataFrame, hot_keys: HotKeys, seed: int
) -> DataFrame:
    """Add ``stop``: the block position and document hash that end each source's partial epoch."""
    partial_epoch_tokens = col("quota") % col("supply")
    docs = lookup_join(token_counts, plan, "source", hot=hot_keys).select(
        "source",
        _block_order(col("full_epochs"), seed).alias("turn"),
        partial_epoch_tokens.alias("wanted"),
        "draw",
        "tokens",
    )
    blocks = docs.groupBy("source", "turn", "wanted").agg(
        F.sum("tokens").alias("tokens")
    )
    remaining_tokens = col("wanted") - col("through") + col("tokens")
    cutoff_blocks = materialize(
        OrderedGroups(blocks, ["source"], ["turn"])
        .scan(through=running_sum("tokens"))
        .filter((remaining_tokens >= 0) & (remaining_tokens < col("tokens")))
        .select("source", "turn", remaining_tokens.alias("missing"))
    )
    cumulative_tokens = F.sum("tokens").over(
        Window.partitionBy("source").orderBy("draw")
    )
    cutoffs = (
        lookup_join(docs, cutoff_blocks, ["source", "turn"])
        .groupBy("source", "turn", "missing", "draw")
        .agg(F.sum("tokens").alias("tokens"))
        .withColumn("taken", cumulative_tokens - col("tokens") / 2 <= col("missing"))
        .groupBy("source", "turn")
        .agg(F.max(when(col("taken"), col("draw"))).alias("draw"))
        .select("source", struct("turn", "draw").alias("stop"))
    )
    return materialize(plan.join(cutoffs, "source"))


def mix_sources(
    docs: DataFrame,
    target: MixTarget = MixTarget(),
    tokens: Column | None = None,
    source: str = "source",
    key_columns: tuple[str, ...] = ("doc_id", "text"),
) -> DataFrame:
    """Build the training stream, with one row per document for each epoch that samples it.

    Adds ``epoch``, the source's ``weight``, ``exponent`` and ``position``. Sorting by position
    interleaves the sources' blocks so that every segment of the stream follows the weights. Each
    source meets its quota to within half a document.

    ``tokens`` defaults to ``estimate_token_count``. Every document counts as at least one token,
    even if its text or count is null. Null is treated as a separate source. Rows with the same
    ``key_columns`` are sampled together as one document. Existing columns with the added names are
    replaced, all others are preserved, and empty input produces empty output.
    """
    tokens = estimate_token_count() if tokens is None else tokens
    sampling_keys = (
        struct(col(source).alias("name")).alias("source"),
        xxhash64(lit(target.seed), *key_columns).alias("draw"),
    )
    token_counts = materialize(
        docs.select(*sampling_keys, greatest(tokens, lit(1)).alias("tokens"))
    )
    hot_keys = HotKeys(token_counts, spread_by="draw")
    log2_blocks = greatest(ceil(log2(col("supply") / target.block_tokens)), lit(0))
    plan = compute_source_weights(token_counts, target).withColumns(
        {
            "blocks": F.pow(2, log2_blocks).cast("long"),
            "full_epochs": expr("quota DIV supply"),
        }
    )
    plan = _with_epoch_cutoffs(token_counts, plan, hot_keys, target.seed)

    epoch = col("epoch")
    block_position = col("turn")
    progress = (epoch + block_position / col("blocks")) * col("supply") / col("quota")
    added_columns = [epoch, col("weight"), col("exponent"), progress.alias("position")]
    row = struct(docs.drop("epoch", "weight", "exponent", "position")["*"]).alias("row")
    return (
        lookup_join(docs.select(row, *sampling_keys), plan, "source", hot=hot_keys)
        .withColumn("epoch", explode(sequence(lit(0), "full_epochs")))
        .withColumn("turn", _block_order(epoch, target.seed))
        .filter((epoch < col("full_epochs")) | (struct("turn", "draw") <= col("stop")))
        .select("row.*", *added_columns)
    )


def temperature_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Resample the documents with flattened source weights, targeting the same token count."""
    docs = read_table(spark, data_dir, "documents").withColumn(
        "n_tokens", estimate_token_count()
    )
    return mix_sources(docs, tokens=col("n_tokens")).select(
        "doc_id", "source", "n_tokens", "epoch", "position", "weight", "exponent"
    )
