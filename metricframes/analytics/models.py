"""Spark ML models trained on fleet-wide data: load forecast, memory risk and workload profiles."""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.ml import PipelineModel
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.clustering import KMeans, KMeansModel
from pyspark.ml.evaluation import BinaryClassificationEvaluator
from pyspark.ml.feature import SQLTransformer, StandardScaler, VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.ml.regression import LinearRegression
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from metricframes.analytics.fleet import (
    CPU_LOAD,
    FETCH_BYTES,
    GC_TIME,
    HEAP_MAX,
    HEAP_USED,
    OUT_OF_MEMORY,
    filter_executors,
    aggregate_cpu_load_by_minute,
)
from metricframes.functions.fields import any_of
from metricframes.functions.times import MINUTE, seconds_between, window_time
from metricframes.functions.values import finite
from metricframes.model import GAUGE, HISTOGRAM
from metricframes.operators.skew import join_skewed
from metricframes.sources.folders import checkpoint

TRAIN = "train"
TEST = "test"
UNLABELLED = "unlabelled"

# Hold out all rows of every fourth registry to evaluate models on unseen processes.
_SPLIT_EXPR = f"if(registry_id % 4 = 0, '{TEST}', '{TRAIN}')"

# Model input signals as (metric kind, name suffix, value column).
_SIGNALS = {
    "heap_used": (GAUGE, HEAP_USED, "value_long"),
    "heap_max": (GAUGE, HEAP_MAX, "value_long"),
    "gc_ms": (GAUGE, GC_TIME, "value_long"),
    "cpu": (GAUGE, CPU_LOAD, "value_double"),
    "fetch": (HISTOGRAM, FETCH_BYTES, "value_long"),
}

PROFILE_FEATURES = ("cpu_load", "heap_share", "fetch_bytes")

_CLUSTERING_ATTEMPTS = 8


@dataclass(frozen=True)
class TrainingResult:
    """A fitted model with its scored rows and evaluation metrics."""

    model: PipelineModel
    scored: DataFrame
    quality: dict[str, float | None]


def build_load_features(observations: DataFrame) -> DataFrame:
    """Build lag features for each minute preceded by three consecutive minutes of CPU load data.

    Each feature is a difference from the ``previous`` minute's load.
    """
    minute_window = Window.partitionBy("registry_id").orderBy("minute")
    lag_features = {
        "second_last": F.lag("load", 2).over(minute_window),
        "third_last": F.lag("load", 3).over(minute_window),
        "last_reading": F.lag("last_load").over(minute_window),
        "usual": F.avg("load").over(
            minute_window.rowsBetween(Window.unboundedPreceding, -1)
        ),
    }
    previous_load = F.lag("load").over(minute_window)
    return (
        aggregate_cpu_load_by_minute(observations)
        .select(
            "registry_id",
            window_time("minute", MINUTE).alias("minute_start"),
            F.expr(f"{_SPLIT_EXPR} as split"),
            F.col("load").alias("actual"),
            previous_load.alias("previous"),
            *(
                (value - previous_load).alias(name)
                for name, value in lag_features.items()
            ),
            (F.lag("minute", 3).over(minute_window) == F.col("minute") - 3).alias(
                "is_case"
            ),
        )
        .where("is_case")
        .drop("is_case")
    )


def train_load_forecast(observations: DataFrame) -> TrainingResult:
    """Fit a linear model of the change in a process's CPU load from one minute to the next."""
    features = checkpoint(build_load_features(observations))
    assembler = _build_assembler(
        ["previous", "second_last", "third_last", "last_reading", "usual"]
    )
    train = features.where(F.col("split") == TRAIN).selectExpr(
        "*", "actual - previous as label"
    )
    if train.isEmpty():
        model = _build_constant_model("0D as prediction")
    else:
        regression = LinearRegression(regParam=1e-4, solver="normal")
        model = PipelineModel([assembler, regression.fit(assembler.transform(train))])

    scored = forecast_load(model, features)
    errors = scored.where(F.col("split") == TEST).selectExpr(
        "sqrt(avg(pow(predicted - actual, 2))) as test_rmse",
        "sqrt(avg(pow(previous - actual, 2))) as previous_minute_rmse",
    )
    return TrainingResult(model, scored, errors.first().asDict())


def forecast_load(model: PipelineModel, features: DataFrame) -> DataFrame:
    """Return the ``predicted`` load for each row from ``build_load_features``."""
    predicted = F.coalesce(finite(F.expr("previous + prediction")), "previous")
    return model.transform(features).select(
        "registry_id",
        "minute_start",
        "split",
        "actual",
        "previous",
        predicted.alias("predicted"),
    )


def build_early_features(
    observations: DataFrame, registries: DataFrame, early_seconds: int = 120
) -> DataFrame:
    """Build each executor's label, split and ``features`` from its first ``early_seconds``.

    Missing features are imputed with 0 and flagged by a missing-value indicator.
    """
    executors = filter_executors(registries)
    heap_limit_expr = "max(if(heap_max > 0, heap_max, null))"
    feature_exprs = {
        "mean_heap_share": f"avg(heap_used) / {heap_limit_expr}",
        "peak_heap_share": f"max(heap_used) / {heap_limit_expr}",
        "heap_growth": f"try_divide(regr_slope(heap_used, age) * {early_seconds}, avg(heap_used))",
        "gc_pace": "log1p(abs(regr_slope(gc_ms, age)))",
        "cpu_load": "avg(cpu)",
    }
    signals = _extract_signals(
        observations, ["heap_used", "heap_max", "gc_ms", "cpu"], "ts"
    )
    aggregated = (
        join_skewed(
            signals, executors.select("registry_id", "started_at"), ["registry_id"]
        )
        .withColumn("age", seconds_between("started_at", "ts"))
        .where(F.col("age") < early_seconds)
        .groupBy("registry_id")
        .agg(*(finite(F.expr(sql)).alias(name) for name, sql in feature_exprs.items()))
    )
    input_cols = {name: F.zeroifnull(name) for name in feature_exprs}
    input_cols |= {
        f"lacks_{name}": F.isnull(name).cast("double") for name in feature_exprs
    }
    features = executors.join(aggregated, "registry_id", "left").withColumns(input_cols)
    return (
        _build_assembler(list(input_cols))
        .transform(features)
        .selectExpr(
            "registry_id",
            f"if(exit_reason is null, '{UNLABELLED}', {_SPLIT_EXPR}) as split",
            f"int(exit_reason = '{OUT_OF_MEMORY}') as label",
            "features",
        )
    )


def train_memory_risk(observations: DataFrame, registries: DataFrame) -> TrainingResult:
    """Fit a logistic regression that predicts whether an executor will run out of memory."""
    features = checkpoint(build_early_features(observations, registries))
    classes_per_split = dict(
        features.groupBy("split").agg(F.size(F.collect_set("label"))).collect()
    )
    if classes_per_split.get(TRAIN) == 2:
        regression = LogisticRegression(regParam=0.02, maxIter=30, tol=1e-4)
        model = PipelineModel([regression.fit(features.where(F.col("split") == TRAIN))])
    else:
        model = _build_constant_model("0.5D as risk")

    scored = score_memory_risk(model, features)
    auc = None
    if classes_per_split.get(TEST) == 2:
        evaluator = BinaryClassificationEvaluator(rawPredictionCol="risk")
        auc = evaluator.evaluate(scored.where(F.col("split") == TEST))
    return TrainingResult(model, scored, {"test_area_under_roc": auc})


def score_memory_risk(model: PipelineModel, features: DataFrame) -> DataFrame:
    """Return the out-of-memory ``risk``, from 0 to 1, for each ``build_early_features`` row."""
    scored = model.transform(features)
    if "probability" in scored.columns:
        scored = scored.withColumn("risk", vector_to_array(F.col("probability"))[1])
    return scored.select("registry_id", "split", "label", "risk")


def build_workload_features(
    observations: DataFrame, registries: DataFrame
) -> DataFrame:
    """Compute mean CPU load, heap utilisation and fetch size for each executor with all three."""
    return (
        _extract_signals(observations, ["cpu", "heap_used", "heap_max", "fetch"])
        .groupBy("registry_id")
        .agg(
            F.avg("cpu").alias("cpu_load"),
            F.expr(
                "avg(heap_used) / max(if(heap_max > 0, heap_max, null)) as heap_share"
            ),
            F.avg("fetch").alias("fetch_bytes"),
        )
        .dropna()
        .join(filter_executors(registries), "registry_id", "left_semi")
    )


def train_profiles(
    observations: DataFrame, registries: DataFrame, k: int = 4
) -> TrainingResult:
    """Cluster executors into ``k`` workload profiles by k-means on standardised features."""
    features = checkpoint(build_workload_features(observations, registries))
    n_distinct = features.select(*PROFILE_FEATURES).distinct().limit(k).count()
    if n_distinct < 2:
        model = _build_constant_model("0 as cluster")
        unexplained_variance = None
    else:
        assembler = _build_assembler(PROFILE_FEATURES)
        scaler = StandardScaler(inputCol="features", outputCol="scaled", withMean=True)
        scaler_model = scaler.fit(assembler.transform(features))
        n_varying_features = sum(std > 0 for std in scaler_model.std)
        kmeans_model, unexplained_variance = _fit_best_kmeans(
            scaler_model.transform(assembler.transform(features)),
            n_distinct,
            n_varying_features,
        )
        model = PipelineModel([assembler, scaler_model, kmeans_model])
    scored = model.transform(features).select(*features.columns, "cluster")
    return TrainingResult(
        model, scored, {"unexplained_variance_share": unexplained_variance}
    )


def _fit_best_kmeans(
    scaled: DataFrame, k: int, n_varying_features: int
) -> tuple[KMeansModel, float]:
    """Return the best k-means model across seeds and its fraction of unexplained variance.

    Stops early once no cluster is empty and at least half of the variance is explained.
    """
    attempts = []
    for seed in range(_CLUSTERING_ATTEMPTS):
        model = KMeans(
            featuresCol="scaled",
            predictionCol="cluster",
            k=k,
            seed=seed,
            initSteps=2 + seed,
            maxIter=100,
            tol=1e-3,
        ).fit(scaled)
        sizes = model.summary.clusterSizes
        n_empty = k - sum(size > 0 for size in sizes)
        unexplained_variance = float(
            model.summary.trainingCost / (n_varying_features * (sum(sizes) - 1))
        )
        attempts.append((n_empty, unexplained_variance, model))
        if n_empty == 0 and unexplained_variance <= 0.5:
            break
    _, unexplained_variance, model = min(attempts, key=lambda attempt: attempt[:2])
    return model, unexplained_variance


def _extract_signals(
    observations: DataFrame, names: Sequence[str], *extra_cols: str
) -> DataFrame:
    """Return deduplicated rows matching any of the named signals, with one column per signal."""

    def matches_signal(name: str) -> Column:
        kind, suffix, _ = _SIGNALS[name]
        return (F.col("kind") == kind) & F.col("metric_name").endswith(suffix)

    def extract_value(name: str) -> Column:
        return F.when(
            matches_signal(name), finite(F.col(_SIGNALS[name][2]).cast("double"))
        ).alias(name)

    matched = observations.where(any_of(map(matches_signal, names)))
    return matched.select(
        "seq", "registry_id", *extra_cols, *map(extract_value, names)
    ).distinct()


def _build_assembler(columns: Sequence[str]) -> VectorAssembler:
    return VectorAssembler(inputCols=list(columns), outputCol="features")


def _build_constant_model(output_expr: str) -> PipelineModel:
    """Build a constant-output fallback model for when training data is insufficient."""
    return PipelineModel(
        [SQLTransformer(statement=f"select *, {output_expr} from __THIS__")]
    )
