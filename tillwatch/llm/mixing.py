"""Resample sources to target mixture weights using entropy balancing.

Each of a document's ``max_copies`` possible copies is sampled with some probability. The maximum
entropy probabilities that meet every source's target word count have odds ``exp(tilt * size)``,
with one exponential tilt parameter per source. The tilts minimise a convex dual and are solved by
Newton's method, with one Spark aggregation per iteration. The resulting sampling rates are then
rounded to integer copy counts in a way that preserves the targets.
"""

from __future__ import annotations

from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillwatch.llm.rows import (
    with_block_id,
    with_row_id,
    alias_passthrough_columns,
    select_texts,
    restore_passthrough_columns,
)
from tillwatch.llm.tasks import Columns, column, map_groups
from tillwatch.llm.words import WHITESPACE
from tillwatch.session import checkpoint_dataframe

# One row per source is collected to the driver and broadcast, so exceeding this raises an error.
MAX_SOURCES = 1_000_000

MAX_NEWTON_STEPS = 60
TOLERANCE = 1e-6

# Rates are rounded per block. This block size is enough to reduce the error to a few words.
BLOCK_DOCUMENTS = 1000

OUTPUT_COLUMNS = (
    "doc_id",
    "size",
    "source_size",
    "target",
    "taken",
    "source",
    "rate",
    "copies",
)

Source = str | None
Weights = Mapping[Source, float]


@dataclass(frozen=True)
class MixtureConfig:
    """Target mixture: ``scale`` times the corpus word count, allocated according to ``weights``.

    ``weights`` maps sources to weights, or is a callable that builds that mapping from the list of
    sources, sorted by code point with null last. Sources without a weight are excluded. With
    ``length_power`` 1, entropy is measured over documents, so long documents absorb most of the
    adjustment; with 0 it is measured over words, and all documents in a source get the same rate.
    """

    weights: Weights | Callable[[list[Source]], Weights]
    scale: float = 1.0
    max_copies: int = 2
    length_power: float = 1.0
    seed: int = 0

    def __post_init__(self) -> None:
        if self.scale < 0 or self.max_copies < 1:
            raise ValueError(
                "scale cannot be negative, and max_copies must be at least 1"
            )

    def targets(self, sizes: Mapping[Source, int]) -> dict[Source, float]:
        """Return the target word count per source, redistributing any shortfall by weight."""
        sources = sorted(sizes, key=lambda source: (source is None, source))
        weights = self.weights(sources) if callable(self.weights) else self.weights
        included = [source for source in sources if weights.get(source, 0) > 0]
        targets = dict.fromkeys(sources, 0.0)
        budget = self.scale * sum(sizes.values())
        weight_sum = sum(weights[s] for s in included)
        for source in sorted(
            included, key=lambda source: sizes[source] / weights[source]
        ):
            share = budget * weights[source] / weight_sum
            targets[source] = float(min(share, self.max_copies * sizes[source]))
            budget = budget - targets[source]
            weight_sum = weight_sum - weights[source]
        return targets


def plan_mixture(
    documents: DataFrame, mixture: MixtureConfig, block_documents: int = BLOCK_DOCUMENTS
) -> DataFrame:
    """Return ``doc_id, size, source_size, target, taken, source, rate, copies`` for each row.

    Sizes count words delimited by ASCII whitespace. ``copies`` is ``rate`` rounded up or down, and
    ``taken`` is ``copies * size``. Texts with no words are never sampled. A null source is treated
    as a regular source. Duplicate rows and rows with a null id count as separate documents. The
    result is deterministic regardless of input partitioning. Empty input gives an empty result.
    """
    return _build_plan(documents, mixture, (), block_documents).select(*OUTPUT_COLUMNS)


def mix_sources(documents: DataFrame, mixture: MixtureConfig) -> DataFrame:
    """Repeat each row ``copies`` times according to ``plan_mixture``, preserving all columns.

    Copies of a row go to different partitions so that they are not adjacent during training.
    """
    plan = _build_plan(documents, mixture, documents.columns, BLOCK_DOCUMENTS)
    epochs = (
        plan.where(F.col("copies") > epoch) for epoch in range(mixture.max_copies)
    )
    return reduce(DataFrame.union, epochs).select(
        *restore_passthrough_columns(documents.columns)
    )


def _build_plan(
    documents: DataFrame,
    mixture: MixtureConfig,
    passthrough: Sequence[str],
    block_documents: int,
) -> DataFrame:
    texts = select_texts(
        documents,
        F.col("source").cast("string"),
        *alias_passthrough_columns(passthrough),
    )
    derived_columns = {
        "size": F.regexp_count("text", F.lit(f"[^{WHITESPACE}]+")).cast("long"),
        "draw": F.xxhash64(F.lit(mixture.seed), "doc_id", "text"),
    }
    rows = with_row_id(texts.withColumns(derived_columns).drop("text"))
    metadata = rows.select("row", "source", "size", "draw")
    if passthrough:
        metadata = checkpoint_dataframe(metadata)

    histogram = checkpoint_dataframe(
        metadata.groupBy("source", "size").agg(F.sum("size").alias("words"))
    )
    sizes = dict(
        histogram.groupBy("source").sum("words").limit(MAX_SOURCES + 1).collect()
    )
    if len(sizes) > MAX_SOURCES:
        raise ValueError(f"cannot mix more than {MAX_SOURCES} sources")
    targets = mixture.targets(sizes)
    tilts = _solve_tilts(histogram, sizes, targets, mixture)

    blocks = with_block_id(metadata, ["source", "draw", "row"], block_documents)
    rate = F.when(
        F.col("size") > 0, mixture.max_copies * _sampling_probability(mixture)
    ).otherwise(0.0)
    with_rates = _with_source_values(blocks, tilt=tilts).withColumn("rate", rate)
    schema = "row long, rate double, copies int"
    copy_counts = map_groups(with_rates, ["source", "block"], _round_block, schema)
    plan = _with_source_values(
        rows.join(copy_counts, "row"), source_size=sizes, target=targets
    )
    return plan.withColumns(
        {
            "source_size": F.col("source_size").cast("long"),
            "taken": F.expr("copies * size"),
        }
    )


def _with_source_values(df: DataFrame, **mappings: Mapping[Source, float]) -> DataFrame:
    """Add a double column per mapping via a broadcast join, dropping rows of unmapped sources."""
    sources = list(next(iter(mappings.values())))
    columns = {"listed": pa.array(sources, pa.string())}
    for name, by_source in mappings.items():
        columns[name] = pa.array(
            [by_source[source] for source in sources], pa.float64()
        )
    lookup = df.sparkSession.createDataFrame(pa.table(columns))
    return df.join(F.broadcast(lookup), F.expr("source <=> listed")).drop("listed")


def _length_weight(mixture: MixtureConfig) -> Column:
    return F.pow("size", mixture.length_power)


def _sampling_probability(mixture: MixtureConfig) -> Column:
    return 1 / (1 + F.exp(-F.col("tilt") * _length_weight(mixture)))


def _solve_tilts(
    histogram: DataFrame,
    sizes: Mapping[Source, int],
    targets: Mapping[Source, float],
    mixture: MixtureConfig,
) -> dict[Source, float]:
    """Solve for each source's tilt by applying Newton's method to the dual.

    The Hessian is diagonal because sources are disjoint. A source's expected word count is steepest
    at tilt 0 and flattens in both directions, so iterating from 0 never overshoots. A source whose
    target is zero or its maximum possible word count has an infinite tilt.
    """
    tilts = {
        source: -np.inf if not target else np.inf
        for source, target in targets.items()
        if not 0 < target < mixture.max_copies * sizes[source]
    }
    unconverged = dict.fromkeys(targets.keys() - tilts.keys(), 0.0)
    expected = mixture.max_copies * _sampling_probability(mixture) * F.col("words")
    slope = expected * (1 - _sampling_probability(mixture)) * _length_weight(mixture)
    # Decimal sums are order-independent, which keeps the iterations deterministic across runs.
    agg_exprs = [
        F.sum(term.cast("decimal(38,9)")).cast("double") for term in (expected, slope)
    ]

    for _ in range(MAX_NEWTON_STEPS):
        if not unconverged:
            return tilts
        totals = (
            _with_source_values(histogram, tilt=unconverged)
            .groupBy("source")
            .agg(*agg_exprs)
        )
        for source, expected_words, curvature in totals.collect():
            gradient = expected_words - targets[source]
            if abs(gradient) <= TOLERANCE * max(targets[source], 1):
                tilts[source] = unconverged.pop(source)
            else:
                unconverged[source] -= gradient / curvature
    raise ArithmeticError(f"the rates of {len(unconverged)} sources did not converge")


def _round_block(block: pa.RecordBatch) -> Columns:
    block = block.sort_by(
        [("size", "descending"), ("draw", "ascending"), ("row", "ascending")]
    )
    rates = column(block, "rate")
    copies = round_rates(rates, column(block, "size"))
    return {"row": block["row"], "rate": rates, "copies": copies}


def round_rates(rates: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """Round each rate up or down, keeping the sampled word count close to its expected value.

    Uses error diffusion: with documents sorted longest first, each rounding error carries over to
    shorter documents, which can correct it more precisely. Avoids rounding in a direction that the
    remaining documents could not compensate for.
    """
    copies = np.floor(rates).astype(np.int32)
    fractional_idx = np.flatnonzero(rates > copies)
    residuals = ((rates - copies) * sizes)[fractional_idx]
    deficit = residuals.sum()
    available = sizes[fractional_idx].sum()
    error = 0.0
    for index, size, residual in zip(
        fractional_idx, sizes[fractional_idx].tolist(), residuals.tolist()
    ):
        available -= size
        error += residual
        excess = max(size - deficit, 0)
        shortfall = max(deficit - available, 0)
        if excess < shortfall or (excess == shortfall and 2 * error >= size):
            copies[index] += 1
            deficit -= size
            error -= size
    return copies
