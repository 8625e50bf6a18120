"""Sample a corpus to target mixture weights by allocating a token budget hierarchically.

The budget is split by domain, then by language, then by source. A node with too few tokens for its
share is capped at its capacity, and the shortfall is redistributed to its siblings in proportion to
their weights. Only the shortfall they cannot cover together is redistributed at the parent level.

Each leaf is read in epochs, each a seeded shuffle of its documents, until its quota is reached.
The sampling plan is computed from token counts alone and has one row per leaf.
"""

import math
from collections.abc import Mapping
from dataclasses import dataclass, field

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from vialhouse.llm.corpus import (
    unnest_input_row,
    doc_order_key,
    nest_input_row,
    read_corpus,
    text_or_empty,
)
from vialhouse.llm.tokens import make_document_encoder, count_tokens
from vialhouse.operators.ordered import with_running_total
from vialhouse.sources.inputs import ensure_min_parallelism
from vialhouse.sources.scratch import frees_scratch, materialize

# Default mixture: the sources in each domain, the fallback domain for unlisted sources, and the weights.
DOMAIN_SOURCES = {
    "wiki": ("src1", "src2"),
    "books": ("src3", "src4", "src5"),
    "news": ("src6", "src7", "src8", "src9"),
}
DEFAULT_DOMAIN = "web"
DEFAULT_WEIGHTS = {
    "domain": {"web": 40, "wiki": 20, "books": 20, "news": 20},
    "lang": {"en": 46, "de": 18, "fr": 18, "es": 18},
    "source": {},
}

# Each leaf's running token total is computed in 2**10 blocks of its shuffled order.
_BLOCK_BITS = 10


@dataclass(frozen=True)
class MixtureConfig:
    """Configuration for a data mixture.

    ``weights`` maps each hierarchy column, from the root down, to the weights of its values relative to
    their siblings. Null and unlisted values have weight 1, and a weight of 0 excludes a value. The
    token ``budget`` defaults to the size of the corpus. No leaf is read more than ``max_epochs`` times.
    """

    weights: Mapping[str, Mapping[str, float]] = field(
        default_factory=lambda: DEFAULT_WEIGHTS
    )
    budget: int | None = None
    max_epochs: float = 3.0
    seed: int = 0

    def __post_init__(self):
        numeric_values = [
            self.budget or 0,
            self.max_epochs,
            *(w for level in self.weights.values() for w in level.values()),
        ]
        if not self.weights or not all(
            0 <= value < math.inf for value in numeric_values
        ):
            raise ValueError(
                "A recipe needs a level, and weights, budget and epochs that are finite and not negative"
            )

    def path(self) -> Column:
        return F.array(*(F.col(level).cast("string") for level in self.weights))

    def weight(self, depth: int) -> Column:
        """Return the weight of the node at a zero-based depth in the ``path`` column."""
        weight = F.lit(1.0)
        for value, configured_weight in list(self.weights.values())[depth].items():
            weight = F.when(
                F.col("path")[depth] == value, float(configured_weight)
            ).otherwise(weight)
        return weight

    def order(self, epoch: Column) -> Column:
        """Return the seeded pseudorandom sort key of the ``doc`` column for an epoch."""
        return F.xxhash64(F.lit(self.seed), epoch.cast("bigint"), "doc")


@frees_scratch
def mixed_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sample the corpus with the default mixture, returning one row each time a document is sampled."""
    docs = ensure_min_parallelism(read_corpus(spark, data_dir), "doc_id")
    tokens = count_tokens(text_or_empty(), make_document_encoder(spark))
    hierarchy_cols = (map_source_to_domain("source").alias("domain"), "lang", "source")
    token_counts_df = materialize(
        docs.select("doc_id", *hierarchy_cols, tokens.alias("n_tokens"))
    )
    return mix_documents(token_counts_df, F.col("n_tokens"))


def map_source_to_domain(
    source_col: str, domain_sources: Mapping[str, tuple[str, ...]] = DOMAIN_SOURCES
) -> Column:
    """Map a source column to its domain, falling back to ``DEFAULT_DOMAIN``."""
    domain_cases = (
        F.when(F.col(source_col).isin(*sources), domain)
        for domain, sources in domain_sources.items()
    )
    return F.coalesce(*domain_cases, F.lit(DEFAULT_DOMAIN))


@frees_scratch
def mix_documents(
    docs: DataFrame, tokens: Column, recipe: MixtureConfig = MixtureConfig()
) -> DataFrame:
    """Return a row each time it is sampled, with its zero-based ``epoch`` and per-epoch sort key ``epoch_order``.

    ``tokens`` is a row's token count; null counts as 0. Documents are never truncated, so a leaf's last
    document may exceed the quota. A null in a hierarchy column is treated as a regular node. Rows in a
    leaf with equal or null ids share a sort key in every epoch and are sampled together. If the budget
    exceeds the corpus capacity, all eligible data is sampled up to ``max_epochs``. Empty input returns
    no rows. Other columns are preserved; existing columns with the output names are overwritten.
    """
    plan_df = plan_mixture(docs, tokens, recipe).select(
        "path", "whole_epochs", "last_order"
    )
    df = nest_input_row(docs, path=recipe.path(), doc=doc_order_key()).join(
        plan_df, "path"
    )
    in_partial_epoch = F.coalesce(
        recipe.order(F.col("whole_epochs")) <= F.col("last_order"), F.lit(False)
    )
    sample_count = F.col("whole_epochs") + in_partial_epoch.cast("bigint")
    df = df.withColumn(
        "epoch",
        F.explode(F.when(sample_count > 0, F.sequence(F.lit(0), sample_count - 1))),
    )
    return unnest_input_row(
        df, epoch=F.col("epoch"), epoch_order=recipe.order(F.col("epoch"))
    )


@frees_scratch
def plan_mixture(
    docs: DataFrame, tokens: Column, recipe: MixtureConfig = MixtureConfig()
) -> DataFrame:
    """Build the sampling plan: one row per leaf ``path`` with its ``tokens``, ``quota`` and cutoff.

    A leaf is read for ``whole_epochs``, plus a partial epoch through sort key ``last_order`` unless that is null.
    """
    token_count = F.greatest(tokens.cast("bigint"), F.lit(0))
    token_counts_df = materialize(
        docs.select(
            recipe.path().alias("path"),
            doc_order_key().alias("doc"),
            token_count.alias("size"),
        )
    )
    leaves_df = materialize(
        token_counts_df.groupBy("path")
        .agg(F.sum("size").alias("tokens"))
        .filter(F.col("tokens") > 0)
    )
    quotas_df = leaves_df.join(_allocate_budgets(leaves_df, recipe), "path").withColumn(
        "quota", F.round("budget").cast("bigint")
    )
    quotas_df = quotas_df.selectExpr(
        "path", "tokens", "quota", "quota DIV tokens AS whole_epochs"
    )
    # Use a surrogate key: grouping by ``path`` would reuse the join's partitioning and leave a skewed leaf in one task.
    quotas_df = materialize(
        quotas_df.withColumn("leaf", F.monotonically_increasing_id())
    )

    partial_epochs_df = quotas_df.selectExpr(
        "path", "leaf", "whole_epochs", "quota % tokens AS rest"
    ).filter(F.col("rest") > 0)
    epoch_order_df = token_counts_df.join(partial_epochs_df, "path").withColumn(
        "order", recipe.order(F.col("whole_epochs"))
    )
    epoch_order_df = epoch_order_df.groupBy("leaf", "rest", "order").agg(
        F.sum("size").alias("size")
    )
    block = F.shiftright("order", 64 - _BLOCK_BITS)
    running_totals_df = with_running_total(
        epoch_order_df,
        "through",
        F.col("size"),
        group=["leaf"],
        order=["order"],
        block=block,
    )
    sampled_df = running_totals_df.filter(
        F.col("through") - F.col("size") < F.col("rest")
    )
    cutoffs_df = sampled_df.groupBy("leaf").agg(F.max("order").alias("last_order"))
    return materialize(quotas_df.join(cutoffs_df, "leaf", "left").drop("leaf"))


def _allocate_budgets(leaves_df: DataFrame, recipe: MixtureConfig) -> DataFrame:
    """Allocate each leaf's ``budget`` by water-filling among siblings, level by level from the root."""
    depths = range(len(recipe.weights))
    has_positive_weights = F.array_min(F.array(*map(recipe.weight, depths))) > 0
    capacity_df = leaves_df.filter(has_positive_weights).select(
        "path", (F.col("tokens") * float(recipe.max_epochs)).alias("supply")
    )
    total_budget = (
        F.sum("tokens") if recipe.budget is None else F.max(F.lit(recipe.budget))
    )
    budgets_df = leaves_df.groupBy(F.slice("path", 1, 0).alias("path")).agg(
        total_budget.cast("double").alias("budget")
    )

    sibling_window = Window.partitionBy("parent")
    preceding_window = sibling_window.orderBy(
        F.col("supply") / F.col("weight"), "path"
    ).rowsBetween(Window.unboundedPreceding, -1)
    preceding_capacity, preceding_weight = (
        F.coalesce(F.sum(name).over(preceding_window), F.lit(0.0))
        for name in ("supply", "weight")
    )
    # Tokens per unit of weight, assuming all preceding siblings are at capacity. The actual rate is the maximum of these.
    rate = F.try_divide(
        F.col("budget") - preceding_capacity,
        F.sum("weight").over(sibling_window) - preceding_weight,
    )
    for depth in depths:
        budgets_df = (
            capacity_df.groupBy(F.slice("path", 1, depth + 1).alias("path"))
            .agg(F.sum("supply").alias("supply"))
            .withColumns(
                {"parent": F.slice("path", 1, depth), "weight": recipe.weight(depth)}
            )
            .join(budgets_df.toDF("parent", "budget"), "parent")
            .withColumn("rate", rate)
            .select(
                "path",
                F.least(
                    "supply", F.col("weight") * F.max("rate").over(sibling_window)
                ).alias("budget"),
            )
        )
    return budgets_df
