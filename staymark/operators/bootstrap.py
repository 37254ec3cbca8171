"""Poisson bootstrap for estimating the sampling error of ROC AUC.

Each member has a Poisson(1) weight in each resample, so n members with the same class and score
have a total weight of Poisson(n). All resamples are drawn in one pass over the distinct scores,
without duplicating member rows.
"""

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from staymark.functions.numbers import floor_div
from staymark.operators.running import running_totals
from staymark.sources.workspace import materialize

SCORES_PER_CHUNK = 4096


def resampled_aucs(points: DataFrame, resamples: int, seed: int) -> DataFrame:
    """Compute ``(resample, roc_auc)`` from ungrouped operating points.

    The AUC is null if a resample is missing a class. Chunks are split by score rank and seeded by
    chunk number, so the draws are deterministic regardless of partitioning or task retries.
    """

    def resample_chunk(key: tuple[int], chunk: pd.DataFrame) -> pd.DataFrame:
        class_counts = chunk.sort_values("point_no")[
            ["positives", "negatives"]
        ].to_numpy()
        # Adjacent scores that contain only the same class can be merged into a single draw.
        continues_run = ((class_counts[1:] == 0) & (class_counts[:-1] == 0)).any(axis=1)
        runs = np.add.reduceat(
            class_counts, np.flatnonzero(np.append(True, ~continues_run))
        )
        rng = np.random.default_rng([seed, *key])
        positives, negatives = (
            rng.poisson(counts, (resamples, len(runs))) for counts in runs.T
        )
        positives_ranked_above = positives.cumsum(axis=1) - positives / 2
        return pd.DataFrame(
            {
                "chunk": key[0],
                "resample": np.arange(resamples),
                "positives": positives.sum(axis=1),
                "negatives": negatives.sum(axis=1),
                "wins_within": (negatives * positives_ranked_above).sum(axis=1),
            }
        )

    chunk_id = floor_div(F.col("point_no"), SCORES_PER_CHUNK).alias("chunk")
    schema = "chunk long, resample long, positives double, negatives double, wins_within double"
    chunked = points.select(chunk_id, "point_no", "positives", "negatives")
    # Each row is expensive to process, so set the partition count instead of sizing it by bytes.
    chunked = chunked.repartition(
        points.sparkSession.sparkContext.defaultParallelism, "chunk"
    )
    totals = materialize(chunked.groupBy("chunk").applyInPandas(resample_chunk, schema))
    totals = running_totals(
        totals, ["chunk"], {"so_far": F.col("positives")}, by=["resample"]
    )
    concordant = F.col("wins_within") + F.col("negatives") * (
        F.col("so_far") - F.col("positives")
    )
    pairs = F.sum("positives") * F.sum("negatives")
    return totals.groupBy("resample").agg(
        F.try_divide(F.sum(concordant), pairs).alias("roc_auc")
    )
