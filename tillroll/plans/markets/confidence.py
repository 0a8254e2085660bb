"""Estimate the probability that each brand leads its category, using a Poisson bootstrap over buyers.

In each bootstrap sample, every buyer gets a weight that multiplies all of their sales. Weights depend only
on the buyer and the sample, so they are consistent across tasks without a shuffle and reproducible across runs.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillroll.functions.measures import as_double, or_zero
from tillroll.jobs import job
from tillroll.operators.ranking import with_place
from tillroll.operators.skew import skew_join
from tillroll.plans import star
from tillroll.scratch import materialize
from tillroll.sources.data_folder import DataFolder

# With this many samples, the chance that an estimated probability is off by more than 0.06 is below 1e-7.
BOOTSTRAP_SAMPLES = 2048

_BRAND_KEY = ["category_2", "brand"]
_BUYERS_PER_BATCH = 128
# Scale sales to whole numbers before summing. Doubles are then exact for sales up to 900 billion, preserving ties.
_AMOUNT_SCALE = 10_000


def bootstrap_lead_probabilities(
    transactions: DataFrame, products: DataFrame, n_samples: int = BOOTSTRAP_SAMPLES
) -> DataFrame:
    """Return each brand's sales, its top buyer's sales, and the fraction of samples in which it leads its `category_2`.

    Lines with a null `user_id` count as a single buyer. Ties are broken by brand name, ascending.
    """
    lines = star.filter_not_null(
        star.filter_sold_lines(transactions), "final_sale"
    ).select("barcode", "user_id", "final_sale")
    buyers = star.join_markets(lines, products).groupBy(*_BRAND_KEY, "user_id")
    buyers = materialize(buyers.agg(star.weighted_sum("final_sale").alias("sales")))
    brands = buyers.groupBy(_BRAND_KEY).agg(
        F.sum("sales").alias("total_sales"), F.max("sales").alias("top_buyer_sales")
    )
    brands = materialize(with_place(brands, _BRAND_KEY))

    buyer_sales = skew_join(
        buyers, brands.select(*_BRAND_KEY, "place"), _BRAND_KEY
    ).select(
        "place",
        F.xxhash64("user_id").alias("buyer"),
        as_double(F.col("sales") * _AMOUNT_SCALE).alias("units"),
    )
    lead_counts = (
        _bootstrap_totals(buyer_sales, n_samples)
        .join(brands.select("category_2", "place"), "place")
        .select("category_2", "place", F.posexplode("totals").alias("draw", "total"))
        .groupBy("category_2", "place", "draw")
        .agg(F.sum("total").alias("total"))
        .groupBy("category_2", "draw")
        .agg(F.min_by("place", F.struct(-F.col("total"), "place")).alias("place"))
        .groupBy("place")
        .count()
    )
    return brands.join(lead_counts, "place", "left").select(
        *_BRAND_KEY,
        as_double("total_sales"),
        as_double("top_buyer_sales"),
        (or_zero("count") / n_samples).alias("lead_chance"),
    )


def _bootstrap_totals(buyer_sales: DataFrame, n_samples: int) -> DataFrame:
    """Return per-sample `totals` for each brand (`place`) as partial sums, since a large brand spans several tasks."""

    def compute_partial_totals(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        # Inverse CDF lookup table that maps each 16-bit integer to a Poisson(1) weight.
        cdf = np.cumsum([1 / math.e / math.factorial(weight) for weight in range(12)])
        weights = np.searchsorted(cdf, (np.arange(1 << 16) + 0.5) / (1 << 16)).astype(
            np.uint8
        )
        hash_multipliers = (
            np.random.default_rng(0).integers(1 << 63, size=n_samples, dtype=np.uint64)
            * 2
            + 1
        )
        for batch in batches:
            brand_ids, buyers, amounts = (column.to_numpy() for column in batch.columns)
            for indices in np.split(
                np.arange(len(brand_ids)), np.flatnonzero(np.diff(brand_ids)) + 1
            ):
                totals = np.zeros(n_samples)
                for chunk in np.split(
                    indices, range(_BUYERS_PER_BATCH, len(indices), _BUYERS_PER_BATCH)
                ):
                    hashes = (
                        np.outer(buyers[chunk].view(np.uint64), hash_multipliers) >> 48
                    )
                    totals += np.einsum(
                        "b,bd->d", amounts[chunk], weights[hashes.view(np.int64)]
                    )
                yield pa.record_batch(
                    {"place": brand_ids[indices[:1]], "totals": [totals]}
                )

    sorted_sales = buyer_sales.repartitionByRange(
        "place", "buyer"
    ).sortWithinPartitions("place")
    return sorted_sales.mapInArrow(
        compute_partial_totals, "place bigint, totals array<double>"
    )


@job
def leading_brand_confidence(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate each brand's probability of leading its category, to expose leads that depend on a few buyers."""
    data = DataFolder(spark, data_dir)
    return bootstrap_lead_probabilities(data.transactions, data.products)
