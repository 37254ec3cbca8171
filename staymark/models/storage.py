"""Store boosters as tables with one row per tree, which, unlike pickles, can be queried with SQL."""

from collections.abc import Mapping

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession

from staymark.models.forest import Booster, Forest


def tree_table(spark: SparkSession, boosters: Mapping[str, Booster]) -> DataFrame:
    """Return one row per tree, with ``(model, tree, intercept)`` and the ``Forest`` arrays."""
    batches = [
        pa.record_batch(
            {
                "model": [name] * forest.size,
                "tree": np.arange(forest.size),
                "intercept": np.full(forest.size, intercept),
                **{
                    field: _to_list_array(array)
                    for field, array in forest._asdict().items()
                },
            }
        )
        for name, (intercept, forest) in boosters.items()
    ]
    return spark.createDataFrame(pa.Table.from_batches(batches).combine_chunks())


def read_boosters(trees: DataFrame) -> dict[str, Booster]:
    """Collect the boosters from a ``tree_table``, whose size depends on the settings, not the data."""
    table = trees.toArrow().sort_by("tree")
    boosters = {}
    for name in table["model"].unique().to_pylist():
        rows = table.filter(pc.equal(table["model"], name))
        forest = Forest(*[np.stack(rows[field].to_numpy()) for field in Forest._fields])
        boosters[name] = Booster(rows["intercept"][0].as_py(), forest)
    return boosters


def _to_list_array(array: np.ndarray) -> pa.ListArray:
    return pa.ListArray.from_arrays(
        np.arange(0, array.size + 1, array.shape[1]), array.ravel()
    )
