"""Train models on transfer history to predict copy durations and failures."""

from datetime import UTC, datetime

from pyspark.ml import Estimator, Pipeline, PipelineModel
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import FeatureHasher
from pyspark.ml.functions import vector_to_array
from pyspark.ml.regression import LinearRegression
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    ceil,
    coalesce,
    col,
    concat_ws,
    count,
    count_distinct,
    covar_pop,
    exp,
    greatest,
    isnotnull,
    least,
    lit,
    log,
    log1p,
    log2,
    sqrt,
    try_divide,
    var_pop,
    when,
)

from partflow.conventions import DEFAULT_CHUNK_BYTES, MIB
from partflow.functions.names import transfer_direction
from partflow.functions.times import seconds_between
from partflow.operators.joins import join_lookup
from partflow.operators.materialize import materialize_and_measure
from partflow.sources.tables import create_dataframe, read_table
from partflow.telemetry.receipts import (
    ATTEMPT_KEY,
    deduplicate_attempts,
    is_failure,
    is_ok,
    read_runs_and_receipts,
    get_run_directions,
)
from partflow.workspace import resolve_output_folder

# Records that started before this timestamp are used for training; the rest are scored.
TRAINING_CUTOFF = datetime(2025, 3, 22, tzinfo=UTC)

# Synthetic priors keep the models trainable on any history: ~1 minute runs, 50% failure rate.
_DURATION_PRIOR = [{"label": 3.0, "weight": 1e-3}, {"label": 5.0, "weight": 1e-3}]
_FAILURE_PRIOR = [{"label": 0.0, "weight": 1.0}, {"label": 1.0, "weight": 1.0}]
# Log durations are clamped to this range to keep predictions positive and finite.
_LOG_SECONDS_BOUNDS = (-20, 40)
_FAILURE_FEATURES = ["node", "rack", "node_type", "direction", "retry", "log_mib"]


def fit_chunk_time_regressions(
    runs: DataFrame, receipts: DataFrame, nodes: DataFrame
) -> DataFrame:
    """Fit a least-squares regression of copy seconds on MiB per direction and node type.

    The coefficients and RMSE are null for groups with fewer than three distinct sizes.
    """
    copies = deduplicate_attempts(
        receipts.where("status = 'ok' AND range_bytes > 0 AND ended_at > started_at"),
        "node_id",
        (col("range_bytes") / MIB).alias("x"),
        seconds_between("started_at", "ended_at").alias("y"),
    )
    samples = _with_runs_and_nodes(copies, runs, receipts, nodes, "inner")
    covariance = covar_pop("x", "y")
    slope = try_divide(covariance, var_pop("x"))
    fit_stats = {
        "latency_seconds": avg("y") - slope * avg("x"),
        "seconds_per_mib": slope,
        "rmse": sqrt(greatest(var_pop("y") - slope * covariance, lit(0))),
    }
    has_enough_sizes = count_distinct("x") >= 3
    return samples.groupBy("direction", "node_type").agg(
        count("*").alias("sample_count"),
        *(
            when(has_enough_sizes, value).alias(name)
            for name, value in fit_stats.items()
        ),
    )


def fit_chunk_time_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the fixed latency and the time per MiB of copying a chunk."""
    nodes = read_table(spark, data_dir, "cluster_nodes")
    return fit_chunk_time_regressions(*read_runs_and_receipts(spark, data_dir), nodes)


def predict_durations(
    runs: DataFrame, model_folder: str, cutoff: datetime = TRAINING_CUTOFF
) -> DataFrame:
    """Predict run durations in seconds from ``cutoff`` on, by ridge regression on log duration."""
    features = _duration_features()
    seconds = seconds_between("started_at", "ended_at")
    actual = when((col("outcome") == "ok") & (seconds > 0), seconds)
    valid_runs = runs.where("source_bytes > 0 AND node_count > 0")
    valid_runs = valid_runs.withColumns({**features, "actual_seconds": actual})
    is_holdout = col("started_at") >= cutoff
    training_data = valid_runs.where(~is_holdout & isnotnull("actual_seconds")).select(
        *features, log("actual_seconds").alias("label"), lit(1.0).alias("weight")
    )
    estimator = LinearRegression(weightCol="weight", regParam=1e-3, solver="normal")
    model = _train(training_data, _DURATION_PRIOR, estimator, 512, model_folder)
    lower_bound, upper_bound = map(lit, _LOG_SECONDS_BOUNDS)
    predicted = exp(least(greatest("prediction", lower_bound), upper_bound))
    scored = model.transform(valid_runs.where(is_holdout))
    return scored.select(
        "run_id", predicted.alias("predicted_seconds"), "actual_seconds"
    )


def predict_run_duration(
    spark: SparkSession, data_dir: str, folder: str | None = None
) -> DataFrame:
    """Predict holdout run durations from features known at start time, and save the model."""
    runs = read_table(spark, data_dir, "transfer_runs")
    return predict_durations(
        runs, resolve_output_folder(spark, "duration_model", folder)
    )


def predict_failures(
    runs: DataFrame,
    receipts: DataFrame,
    nodes: DataFrame,
    model_folder: str,
    cutoff: datetime = TRAINING_CUTOFF,
) -> DataFrame:
    """Score the attempts from ``cutoff`` on with a logistic regression trained on earlier ones.

    All features are categorical or bucketed, so the training data aggregates into weighted rows
    and the cost of an optimizer iteration is independent of the number of receipts.
    """
    attempts = deduplicate_attempts(
        receipts.where(is_ok() | is_failure()),
        "node_id",
        (col("started_at") >= cutoff).alias("later"),
        is_failure().alias("failed"),
        F.round(log2(1 + greatest("range_bytes", lit(0)) / MIB)).alias("log_mib"),
    )
    attempts = _with_runs_and_nodes(
        attempts, runs, receipts, nodes, "left"
    ).withColumns(
        {
            "node": col("node_id").cast("string"),
            "retry": least("attempt", lit(3)).cast("string"),
        }
    )
    training_data, metrics = materialize_and_measure(
        attempts.where("NOT later")
        .groupBy(*_FAILURE_FEATURES, col("failed").cast("double").alias("label"))
        .agg(count("*").cast("double").alias("weight")),
        receipts=F.sum("weight"),
    )
    # Like a Gaussian prior on each coefficient, regularization weakens as the training set grows.
    reg_param = 2 / (metrics["receipts"] + 2)
    estimator = LogisticRegression(
        weightCol="weight",
        regParam=reg_param,
        standardization=False,
        maxIter=25,
        tol=1e-4,
    )
    model = _train(training_data, _FAILURE_PRIOR, estimator, 2**15, model_folder)
    risk = vector_to_array("probability")[1].alias("failure_risk")
    return model.transform(attempts.where("later")).select(*ATTEMPT_KEY, "failed", risk)


def predict_attempt_failure(
    spark: SparkSession, data_dir: str, folder: str | None = None
) -> DataFrame:
    """Predict which holdout attempts will fail so they can be reassigned, and save the model."""
    return predict_failures(
        *read_runs_and_receipts(spark, data_dir),
        read_table(spark, data_dir, "cluster_nodes"),
        resolve_output_folder(spark, "failure_model", folder),
    )


def _with_runs_and_nodes(
    attempts: DataFrame,
    runs: DataFrame,
    receipts: DataFrame,
    nodes: DataFrame,
    how: str,
) -> DataFrame:
    enriched = join_lookup(
        attempts, get_run_directions(runs), ["run_id"], how, keys_like=receipts
    )
    return join_lookup(
        enriched, nodes.drop("host"), ["node_id"], how, keys_like=receipts
    )


def _duration_features() -> dict[str, Column]:
    """Build the feature expressions for the duration model.

    Duration is startup time plus work / throughput. Terms of the form log(1 + work / scale), at
    several scales, let a linear model approximate the resulting nonlinearity in log duration.
    """
    source_mib = col("source_bytes") / MIB
    node_count = col("node_count")
    direction = transfer_direction("src_url")
    chunk_mb = greatest(coalesce("chunk_mb", lit(DEFAULT_CHUNK_BYTES // MIB)), lit(1))
    chunk_count = greatest(
        coalesce("planned_chunks", ceil(source_mib / chunk_mb)), lit(1)
    )
    workloads = {
        "node_mib": source_mib / least(node_count, chunk_count),
        "chunk_mib": source_mib / chunk_count,
        "node_chunks": chunk_count / node_count,
    }
    return {
        "route": concat_ws(" ", direction, "node_type"),
        "mode": concat_ws(" ", direction, "concat"),
        "log_nodes": log(node_count),
        **{
            f"{name}_{scale}": log1p(workload / scale)
            for name, workload in workloads.items()
            for scale in (4, 64, 1024)
        },
    }


def _train(
    training_data: DataFrame,
    prior: list[dict],
    estimator: Estimator,
    num_features: int,
    folder: str,
) -> PipelineModel:
    """Fit ``estimator`` on hashed features, save the model and return the reloaded copy."""
    feature_cols = [
        name for name in training_data.columns if name not in ("label", "weight")
    ]
    hasher = FeatureHasher(
        inputCols=feature_cols, outputCol="features", numFeatures=num_features
    )
    prior_data = create_dataframe(training_data.sparkSession, prior)
    training_data = training_data.unionByName(prior_data, allowMissingColumns=True)
    Pipeline(stages=[hasher, estimator]).fit(training_data).save(folder)
    return PipelineModel.load(folder)
