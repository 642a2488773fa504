"""Jobs that fit regime models to five-factor returns, or label dates with a supplied model."""

from collections.abc import Sequence

import numpy as np
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tailmark.conventions import FIVE_FACTORS
from tailmark.functions.numbers import array_literal
from tailmark.operators.factor_returns import KEY_COLUMNS, complete_rows
from tailmark.operators.factor_risk import by_factor
from tailmark.operators.regimes import detection
from tailmark.operators.regimes.detection import SEED
from tailmark.operators.regimes.features import fit_scaling, standardize
from tailmark.operators.regimes.kmeans import Centres, assign_nearest_centre
from tailmark.operators.regimes.markov import HiddenMarkov
from tailmark.operators.regimes.mixture import Mixture
from tailmark.operators.regimes.neural import Network
from tailmark.operators.regimes.pooled import pooled
from tailmark.runtime import resolve_output_dir
from tailmark.sources.files import read_table_or_empty, write_tables
from tailmark.sources.tables import read_table

# Default models on standardized factors: regimes 0, 1 and 2 have low, normal and high volatility.
_MEANS = np.outer([0.1, 0.0, -0.3], np.ones(5))
_COVARIANCES = np.multiply.outer([0.5, 1.0, 4.0], np.where(np.eye(5), 1.0, 0.2))
_SHARES = np.array([0.6, 0.3, 0.1])
_TRANSITIONS = np.array([[0.95, 0.04, 0.01], [0.06, 0.91, 0.03], [0.02, 0.09, 0.89]])
DEFAULT_MIXTURE = Mixture(_SHARES, _MEANS, _COVARIANCES)
DEFAULT_MARKOV = HiddenMarkov(_SHARES, _TRANSITIONS, _MEANS, _COVARIANCES)
DEFAULT_CENTRES = (
    (0.3, 0.1, -0.2, 0.0, -0.1),
    (-0.2, 0.0, 1.0, 0.5, 1.0),
    (-1.5, -1.0, -0.5, 1.0, 0.5),
)
DEFAULT_NETWORK = Network.untrained([5, 64, 64, 3])

FIRST_NEW_DATE = "2025-01-01"

_GAUSSIAN = ("z_mean", *(f"cov_{name}" for name in FIVE_FACTORS))


def _load_complete_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    return complete_rows(read_table(spark, data_dir, "factor_returns"))


def _load_features(
    spark: SparkSession, data_dir: str, sample: bool = True
) -> tuple[DataFrame, DataFrame]:
    """Return all complete rows standardized per market, along with the scaling parameters."""
    returns_df = _load_complete_rows(spark, data_dir)
    scaling = fit_scaling(returns_df, FIVE_FACTORS)
    return standardize(returns_df, FIVE_FACTORS, scaling, sample), scaling


def _load_out_of_sample_features(
    spark: SparkSession, data_dir: str, first_new_date: str, sample: bool = True
) -> DataFrame:
    """Standardize rows on or after ``first_new_date`` with the scaling fitted on each market's earlier rows."""
    returns_df = _load_complete_rows(spark, data_dir)
    is_out_of_sample = F.col("trade_date") >= first_new_date
    return standardize(
        returns_df.filter(is_out_of_sample),
        FIVE_FACTORS,
        fit_scaling(returns_df.filter(~is_out_of_sample), FIVE_FACTORS),
        sample,
    )


def _fit_and_save_models(
    spark: SparkSession,
    data_dir: str,
    output: str | None,
    detector: str,
    n_regimes: int,
) -> DataFrame:
    """Fit one model per market and save the models with their scaling parameters for ``predict_regimes``."""
    output = resolve_output_dir(spark, output)
    models = detection.detect_regimes(
        _load_complete_rows(spark, data_dir), FIVE_FACTORS, detector, n_regimes
    ).models
    write_tables(output, models=models)
    return read_table_or_empty(spark, f"{output}/models", models.schema)


def _explode_gaussians_by_factor(models: DataFrame, *extra_columns: str) -> DataFrame:
    """Return one row per market, regime and factor with its ``z_mean`` and its row of the covariance matrix."""
    regimes = models.selectExpr(
        "*", "posexplode(means) AS (regime, z_mean)"
    ).withColumn("cov", F.expr("covariances[regime]"))
    params_df = by_factor(
        regimes,
        ["series_id", "regime", *extra_columns],
        list(FIVE_FACTORS.values()),
        "z_mean",
        "cov",
    )
    return params_df.withColumns(
        {f"cov_{name}": F.get("cov", i) for i, name in enumerate(FIVE_FACTORS)}
    )


def gmm_fit(
    spark: SparkSession, data_dir: str, output: str | None = None, n_regimes: int = 3
) -> DataFrame:
    """Fit a Gaussian mixture per market, and return its weights, means and full covariances."""
    params_df = _explode_gaussians_by_factor(
        _fit_and_save_models(spark, data_dir, output, "gmm", n_regimes),
        "weights",
        "log_likelihood",
    )
    return params_df.selectExpr(
        "series_id",
        "regime",
        "factor",
        "weights[regime] AS weight",
        *_GAUSSIAN,
        "log_likelihood",
    )


def hmm_fit(
    spark: SparkSession, data_dir: str, output: str | None = None, n_regimes: int = 3
) -> DataFrame:
    """Fit a hidden Markov model per market, and return start and transition probabilities, means and covariances."""
    models = _fit_and_save_models(spark, data_dir, output, "hmm", n_regimes)
    params_df = _explode_gaussians_by_factor(
        models, "start", "transitions", "log_likelihood", "n_iter"
    )
    probability_exprs = [
        "start[regime] AS start_prob",
        *(
            f"transitions[regime][{to_regime}] AS to_{to_regime}"
            for to_regime in range(n_regimes)
        ),
    ]
    return params_df.selectExpr(
        "series_id",
        "regime",
        "factor",
        *_GAUSSIAN,
        *probability_exprs,
        "log_likelihood",
        "n_iter",
    )


def predict_regimes(
    spark: SparkSession, data_dir: str, models: str, detector: str
) -> DataFrame:
    """Label each market's dates with the previously fitted models stored at ``models``."""
    return detection.predict_each_series(
        _load_complete_rows(spark, data_dir),
        FIVE_FACTORS,
        spark.read.parquet(models),
        detector,
    )


def predict_shared_regimes(
    spark: SparkSession, data_dir: str, fitted: str, detector: str
) -> DataFrame:
    """Label each market's dates with the shared gmm, kmeans or neural model stored at ``fitted``.

    If several mixtures are stored, the one with the lowest BIC is used.
    """
    model_class = (
        Network if detector == "neural" else detection.get_model_class(detector)
    )
    models, scaling = (
        spark.read.parquet(f"{fitted}/{name}") for name in ("models", "scaling")
    )
    model = detection.model_from_row(
        model_class,
        (models.orderBy("bic") if model_class is Mixture else models).first(),
    )
    return detection.predict(
        standardize(
            _load_complete_rows(spark, data_dir),
            FIVE_FACTORS,
            scaling,
            model_class is not Centres,
        ),
        model,
    )


def out_of_sample_regimes(
    spark: SparkSession,
    data_dir: str,
    detector: str = "hmm",
    n_regimes: int = 3,
    first_new_date: str = FIRST_NEW_DATE,
) -> DataFrame:
    """Fit each market on dates before ``first_new_date`` and label the rest, to check that the regimes generalize."""
    returns_df = _load_complete_rows(spark, data_dir)
    is_out_of_sample = F.col("trade_date") >= first_new_date
    models = detection.detect_regimes(
        returns_df.filter(~is_out_of_sample), FIVE_FACTORS, detector, n_regimes
    ).models
    labels = detection.predict_each_series(
        returns_df.filter(is_out_of_sample), FIVE_FACTORS, models, detector
    )
    return detection.with_probability_columns(labels, n_regimes)


def gmm_model_selection(
    spark: SparkSession, data_dir: str, output: str | None = None, max_regimes: int = 5
) -> DataFrame:
    """Fit and save mixtures of 1 to ``max_regimes`` regimes, pooled across markets, and compare their AIC and BIC."""
    features, scaling = _load_features(spark, data_dir)
    with pooled(features) as pooled_features:
        mixtures = Mixture.fit_pooled(pooled_features, range(1, max_regimes + 1), SEED)
    models = detection.models_to_dataframe(spark, mixtures)
    write_tables(resolve_output_dir(spark, output), models=models, scaling=scaling)
    best_n_regimes = len(min(mixtures, key=lambda mixture: mixture.bic).weights)
    criteria = ("n_rows", "n_params", "log_likelihood", "aic", "bic")
    return models.selectExpr(
        "size(weights) AS n_regimes",
        *criteria,
        f"size(weights) = {best_n_regimes} AS is_best",
    )


def kmeans_fit(
    spark: SparkSession, data_dir: str, output: str | None = None, n_regimes: int = 3
) -> DataFrame:
    """Fit k-means centres pooled across markets, and save them with each market's scaling parameters."""
    features, scaling = _load_features(spark, data_dir, sample=False)
    with pooled(features) as pooled_features:
        models = detection.models_to_dataframe(
            spark, [Centres.fit_pooled(pooled_features, n_regimes, SEED)]
        )
    write_tables(resolve_output_dir(spark, output), models=models, scaling=scaling)
    return models.selectExpr("*", "posexplode(centres) AS (regime, centre)").selectExpr(
        "regime",
        *(f"centre[{i}] AS {name}" for i, name in enumerate(FIVE_FACTORS)),
        "n_rows[regime] AS n_rows",
        "inertia[regime] AS inertia",
    )


def neural_fit(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    epochs: int = 50,
    rate: float = 0.01,
    start: Network = DEFAULT_NETWORK,
) -> DataFrame:
    """Train the neural detector on all markets, save it with its labels, and return the entropy per epoch."""
    features, scaling = _load_features(spark, data_dir)
    with pooled(features) as pooled_features:
        network, entropies = start.train(pooled_features, epochs, rate)
    models = detection.models_to_dataframe(spark, [network])
    labels = detection.predict(pooled_features.rows, network)
    write_tables(
        resolve_output_dir(spark, output), models=models, scaling=scaling, labels=labels
    )
    return models.select(
        F.posexplode(array_literal(entropies, "double")).alias("epoch", "entropy")
    )


def gmm_predict(
    spark: SparkSession,
    data_dir: str,
    first_new_date: str = FIRST_NEW_DATE,
    model: Mixture | None = DEFAULT_MIXTURE,
) -> DataFrame:
    """Label out-of-sample dates with a supplied mixture, using each market's in-sample scaling."""
    labels = detection.predict(
        _load_out_of_sample_features(spark, data_dir, first_new_date), model
    )
    return detection.with_probability_columns(labels, len(model.weights))


def kmeans_predict(
    spark: SparkSession,
    data_dir: str,
    first_new_date: str = FIRST_NEW_DATE,
    centres: Sequence[Sequence[float]] = DEFAULT_CENTRES,
) -> DataFrame:
    """Assign out-of-sample dates to the nearest supplied centre, using each market's in-sample scaling."""
    assignments = assign_nearest_centre(
        _load_out_of_sample_features(spark, data_dir, first_new_date, sample=False),
        F.col("z"),
        centres,
    )
    return detection.with_probability_columns(
        assignments.select(*KEY_COLUMNS, "regime", "distance", "probabilities"),
        len(centres),
    )


def hmm_decode(
    spark: SparkSession, data_dir: str, model: HiddenMarkov | None = DEFAULT_MARKOV
) -> DataFrame:
    """Return each market's most likely regime path and smoothed probabilities under a supplied hidden Markov model."""
    labels = detection.predict(_load_features(spark, data_dir)[0], model)
    return detection.with_probability_columns(labels, len(model.start))


def neural_predict(
    spark: SparkSession, data_dir: str, model: Network | None = DEFAULT_NETWORK
) -> DataFrame:
    """Score each market and date with a supplied neural detector."""
    labels = detection.predict(_load_features(spark, data_dir)[0], model)
    return detection.with_probability_columns(labels, model.sizes[-1])
