"""Encode postings as sets of feature tokens, such as `tag=sql`."""

import logging

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.feature import HashingTF
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import concat, concat_ws, lit, transform

log = logging.getLogger(__name__)

# Tree aggregation depth, so that no single process has to merge every task's partial sums.
AGGREGATION_DEPTH = 3
# Training stops when the loss converges. Reaching the iteration limit indicates a problem.
TOLERANCE = 1e-4
MAX_ITERATIONS = 1000
# Divided by the row count, so that a token's shrinkage depends on its count rather than its share.
L2_PENALTY = 3.0
# Penalize the unscaled weights. Standardization would leave the rarest tokens under-regularized.
FIT_SETTINGS = {
    "standardization": False,
    "tol": TOLERANCE,
    "maxIter": MAX_ITERATIONS,
    "aggregationDepth": AGGREGATION_DEPTH,
}


def tokens(**features: Column) -> Column:
    """Combine array columns into one array of `name=value` tokens. A null value yields `name`."""

    def add_prefix(name: str, values: Column) -> Column:
        return transform(values, lambda value: concat_ws("=", lit(name), value))

    return concat(*(add_prefix(name, values) for name, values in features.items()))


def make_token_hasher(num_features: int) -> HashingTF:
    """Create a pipeline stage that hashes `tokens` into binary features, without a vocabulary."""
    return HashingTF(
        inputCol="tokens", outputCol="features", numFeatures=num_features, binary=True
    )


def fit_stages(stages: list, training: DataFrame) -> PipelineModel:
    """Fit a pipeline that has a linear model, and report if that has not converged."""
    pipeline = Pipeline(stages=stages).fit(training)
    model = next(stage for stage in pipeline.stages if stage.hasParam("maxIter"))
    if model.summary.totalIterations >= model.getMaxIter():
        log.warning(
            "%s has not converged in %d iterations", model.uid, model.getMaxIter()
        )
    return pipeline
