"""The outreach list metric, exposed as an evaluator for Spark ML hyperparameter tuning."""

from typing import Any

from pyspark.ml.evaluation import Evaluator
from pyspark.ml.param import Param, Params, TypeConverters
from pyspark.ml.param.shared import HasLabelCol, HasProbabilityCol
from pyspark.ml.util import DefaultParamsReadable, DefaultParamsWritable
from pyspark.sql import DataFrame, Row
from pyspark.sql import functions as F

from staymark.ml.stages import churn_chance
from staymark.operators.frames import alias_columns
from staymark.operators.ranking import DEFAULT_MIN_RECALL, best_cutoffs, precision_curve


class OutreachEvaluator(
    Evaluator,
    HasLabelCol,
    HasProbabilityCol,
    DefaultParamsReadable,
    DefaultParamsWritable,
):
    """Computes the best precision at k, ranked by churn risk, with recall of at least ``minRecall``.

    Every k is evaluated on an exact distributed ranking, without binning or sampling.
    """

    minRecall = Param(
        Params._dummy(),
        "minRecall",
        "the share of churners to reach",
        TypeConverters.toFloat,
    )
    idCol = Param(
        Params._dummy(),
        "idCol",
        "a unique integer that breaks ties",
        TypeConverters.toString,
    )

    def __init__(self, **params: Any):
        super().__init__()
        self._setDefault(minRecall=DEFAULT_MIN_RECALL, idCol="member_id")._set(**params)

    def best_list(self, predictions: DataFrame) -> Row:
        """Return the ``ranking.best_cutoffs`` row, whose threshold can be passed to ``OutreachCutoff``."""
        columns = alias_columns(
            member_id=F.col(self.getOrDefault(self.idCol)),
            score=churn_chance(self.getProbabilityCol()),
            churn=F.col(self.getLabelCol()).cast("int"),
        )
        curve = precision_curve(predictions.select(columns))
        best_cutoff = best_cutoffs(curve, [self.getOrDefault(self.minRecall)]).first()
        if best_cutoff is None:
            raise ValueError("there are no predictions to evaluate")
        return best_cutoff

    def _evaluate(self, predictions: DataFrame) -> float:
        return self.best_list(predictions).best_precision
