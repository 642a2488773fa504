"""Check regime detectors against brute-force search, textbook recursions and synthetic data with known regimes."""

import itertools
from dataclasses import replace

import numpy as np
import pytest
from pytest import approx

from tailmark import cli
from tailmark.conventions import FIVE_FACTORS
from tailmark.operators.prices import Calendar, History
from tailmark.operators.regimes import detection, pooled
from tailmark.operators.regimes.cross_section import fit_cross_sectional_regimes
from tailmark.operators.regimes.kmeans import Centres
from tailmark.operators.regimes.markov import HiddenMarkov
from tailmark.operators.regimes.mixture import Mixture
from tailmark.operators.regimes.neural import Network
from tailmark.plans import (
    market_data_sql,
    regime_analysis,
    regime_models,
    regime_statistics_sql,
    shared_sql,
)
from tailmark.plans.regime_statistics import regime_metrics_soft
from tests.awkward_tables import write_rows
from tests.comparison import assert_same_rows, run_sql
from tests.rows import day, create_df

COVARIANCE_COLUMNS = [f"cov_{name}" for name in FIVE_FACTORS]
PROBABILITY_COLUMNS = ["p0", "p1", "p2"]


def z_scores(values: np.ndarray, ddof: int = 1) -> np.ndarray:
    z = np.zeros_like(values)
    non_constant = np.ptp(values, axis=0) > 0
    if non_constant.any():
        z[:, non_constant] = (values - values.mean(axis=0))[:, non_constant] / values[
            :, non_constant
        ].std(axis=0, ddof=ddof)
    return z


def load_standardized_series(data_dir: str, ddof: int = 1) -> dict[int, np.ndarray]:
    rows = run_sql(
        f"WITH {shared_sql.COMPLETE_ROWS} FROM complete_rows ORDER BY trade_date",
        data_dir,
    ).to_pandas()
    return {
        series_id: z_scores(group[list(FIVE_FACTORS)].to_numpy(), ddof)
        for series_id, group in rows.groupby("series_id")
    }


def log_densities(z, means, covariances) -> np.ndarray:
    sq_mahalanobis = [
        ((z - mean) @ np.linalg.inv(cov) * (z - mean)).sum(axis=1)
        for mean, cov in zip(means, covariances)
    ]
    return -0.5 * (
        np.transpose(sq_mahalanobis)
        + np.linalg.slogdet(2 * np.pi * np.asarray(covariances))[1]
    )


def posteriors(z, weights, means, covariances) -> tuple[np.ndarray, float]:
    log_joint = log_densities(z, means, covariances) + np.log(weights)
    log_marginal = np.logaddexp.reduce(log_joint, axis=1)
    return np.exp(log_joint - log_marginal[:, None]), log_marginal.sum()


def run_m_step(z, responsibilities, ridge: float) -> tuple:
    sample_weights = responsibilities.T + 1e-300
    covariances = [
        np.cov(z.T, aweights=w, bias=True) + ridge * np.eye(z.shape[1])
        for w in sample_weights
    ]
    return (
        sample_weights.mean(axis=1),
        [np.average(z, axis=0, weights=w) for w in sample_weights],
        covariances,
    )


def single_gaussian_log_likelihood(z, ridge: float) -> float:
    return posteriors(z, *run_m_step(z, np.ones((len(z), 1)), ridge))[1]


def forward_backward(z, model: HiddenMarkov) -> tuple[np.ndarray, np.ndarray, float]:
    log_emissions = log_densities(z, model.means, model.covariances)
    log_transitions = np.log(model.transitions + 1e-300)
    alpha = np.log(model.start + 1e-300) + log_emissions
    beta = np.zeros_like(log_emissions)
    for t in range(1, len(z)):
        alpha[t] = (
            np.logaddexp.reduce(alpha[t - 1][:, None] + log_transitions)
            + log_emissions[t]
        )
        beta[-t - 1] = np.logaddexp.reduce(
            log_transitions + log_emissions[-t] + beta[-t], axis=1
        )
    log_likelihood = np.logaddexp.reduce(alpha[-1])
    transition_counts = np.exp(
        alpha[:-1, :, None]
        + log_transitions
        + (log_emissions + beta)[1:, None, :]
        - log_likelihood
    ).sum(axis=0)
    return (
        np.exp(alpha + beta - log_likelihood),
        transition_counts + 1e-300,
        log_likelihood,
    )


def parameters_by_series(params_df) -> dict:
    params = params_df.toPandas()
    params["slot"] = params.factor.map(
        {name: index for index, name in enumerate(FIVE_FACTORS.values())}
    )
    return dict(list(params.sort_values(["regime", "slot"]).groupby("series_id")))


def extract_gaussian_params(params) -> tuple[np.ndarray, np.ndarray]:
    return params.z_mean.to_numpy().reshape(3, 5), params[
        COVARIANCE_COLUMNS
    ].to_numpy().reshape(3, 5, 5)


def to_sorted_pandas(df):
    return df.toPandas().sort_values(
        [name for name in ("series_id", "trade_date") if name in df.columns]
    )


def network_probabilities(z, parameters) -> np.ndarray:
    w1, b1, w2, b2, w3, b3 = np.split(
        parameters, np.cumsum([5 * 64, 64, 64 * 64, 64, 64 * 3])
    )
    hidden = np.maximum(
        np.maximum(z @ w1.reshape(5, 64) + b1, 0) @ w2.reshape(64, 64) + b2, 0
    )
    exp_logits = np.exp(hidden @ w3.reshape(64, 3) + b3)
    return exp_logits / exp_logits.sum(axis=1, keepdims=True)


def mean_entropy(z, parameters) -> float:
    p = network_probabilities(z, parameters)
    return -(p * np.log(p + 1e-8)).sum(axis=1).mean()


@pytest.mark.parametrize("n_dates", [1, 2, 3, 6, 7])
def test_hmm_decoding_matches_brute_force(n_dates):
    model = regime_models.DEFAULT_MARKOV
    z = np.random.default_rng(n_dates).normal(0, 1.4, (n_dates, 5))
    paths = np.array(list(itertools.product(range(3), repeat=n_dates)))
    densities = np.exp(log_densities(z, model.means, model.covariances))[
        np.arange(n_dates), paths
    ].prod(axis=1)
    joint_probs = (
        model.start[paths[:, 0]]
        * model.transitions[paths[:, :-1], paths[:, 1:]].prod(axis=1)
        * densities
    )
    decoded_path, probabilities = model.predict(z)
    assert list(decoded_path) == list(paths[joint_probs.argmax()])
    assert probabilities == approx(
        np.einsum("p,ptk->tk", joint_probs / joint_probs.sum(), np.eye(3)[paths])
    )
    assert model.smooth(z)[2] == approx(np.log(joint_probs.sum()))


def test_probabilities_are_numerically_stable_for_long_series_and_outliers():
    z = np.random.default_rng(0).normal(size=(5000, 5))
    z[[0, 2500]] = 300.0
    assert regime_models.DEFAULT_MARKOV.predict(z)[1] == approx(
        forward_backward(z, regime_models.DEFAULT_MARKOV)[0]
    )
    assert regime_models.DEFAULT_MIXTURE.predict(z)[1][0] == approx([0, 0, 1])


@pytest.mark.parametrize("kind", [Mixture, HiddenMarkov, Centres])
def test_fit_handles_identical_rows(kind):
    z = np.zeros((40, 5))
    assert kind.fit(z, 3, seed=1).predict(z)[1].sum(axis=1) == approx(1)


def test_gradient_matches_finite_differences():
    network = regime_models.DEFAULT_NETWORK
    z = np.random.default_rng(1).normal(size=(30, 5))
    gradient = network.entropy_and_gradient(z)[1:] / len(z)
    for index in [*range(0, len(gradient), 97), len(gradient) - 1]:
        delta = 1e-6 * (np.arange(len(gradient)) == index)
        numerical_gradient = (
            mean_entropy(z, network.parameters + delta)
            - mean_entropy(z, network.parameters - delta)
        ) / 2e-6
        assert gradient[index] == approx(numerical_gradient, abs=1e-7)


@pytest.mark.parametrize("detector", detection.DETECTORS)
def test_recovers_true_regimes_on_held_out_dates(spark, detector):
    rng = np.random.default_rng(7)
    true_labels = np.arange(400) // 25 % 2
    values = rng.normal(size=(2, 400, 2)) + 5 * true_labels[:, None]
    rows = [
        (series_id, day(t), *(values[series_id, t] * (1 + 99 * series_id)))
        for series_id in range(2)
        for t in range(400)
    ]
    df = create_df(
        spark,
        "series_id bigint, trade_date date, a double, b double",
        [*rows, (9, day(399), 0.0, 0.0)],
    )
    is_held_out = df.trade_date >= day(300)
    models = detection.detect_regimes(
        df.where(~is_held_out), ["a", "b"], detector, 2
    ).models
    labels = to_sorted_pandas(
        detection.predict_each_series(
            df.where(is_held_out), ["a", "b"], models, detector
        )
    )
    for predicted in labels.regime.to_numpy().reshape(2, 100):
        assert (
            max(
                (predicted == true_labels[300:]).mean(),
                (predicted != true_labels[300:]).mean(),
            )
            > 0.97
        )


def test_rejects_unknown_detector_and_missing_model(spark, awkward):
    with pytest.raises(ValueError, match="Unknown detector"):
        regime_analysis.regime_analysis(spark, awkward, detector="neural")
    with pytest.raises(ValueError, match="No fitted model"):
        regime_models.gmm_predict(spark, awkward, model=None)


def test_gmm_fit_converges(spark, awkward):
    series = load_standardized_series(awkward)
    fits = parameters_by_series(regime_models.gmm_fit(spark, awkward))
    assert fits.keys() == {series_id for series_id, z in series.items() if len(z) >= 30}
    for series_id, params in fits.items():
        z, weights = series[series_id], params.weight.to_numpy()[::5]
        responsibilities, log_likelihood = posteriors(
            z, weights, *extract_gaussian_params(params)
        )
        assert weights.min() > 0 and weights.sum() == approx(1)
        assert params.log_likelihood.to_numpy() == approx(
            log_likelihood
        ) and log_likelihood > single_gaussian_log_likelihood(z, 1e-6)
        assert posteriors(z, *run_m_step(z, responsibilities, 1e-6))[
            1
        ] - log_likelihood < 1e-3 * len(z)


def test_hmm_fit_converges_and_reproduces_analysis_labels(spark, awkward, tmp_path):
    series = load_standardized_series(awkward)
    fits = parameters_by_series(
        regime_models.hmm_fit(spark, awkward, f"{tmp_path}/fit")
    )
    labels = to_sorted_pandas(
        regime_analysis.regime_analysis(spark, awkward, f"{tmp_path}/analysis")
    )
    assert (
        fits.keys()
        == set(labels.series_id)
        == {series_id for series_id, z in series.items() if len(z) >= 30}
    )
    for series_id, params in fits.items():
        z, regimes = series[series_id], params.iloc[::5]
        model = HiddenMarkov(
            regimes.start_prob.to_numpy(),
            regimes[["to_0", "to_1", "to_2"]].to_numpy(),
            *extract_gaussian_params(params),
        )
        responsibilities, transition_counts, log_likelihood = forward_backward(z, model)
        assert model.start.sum() == approx(1) and model.transitions.sum(
            axis=1
        ) == approx(1)
        assert params.log_likelihood.to_numpy() == approx(
            log_likelihood
        ) and log_likelihood > single_gaussian_log_likelihood(z, 1e-3)
        updated_model = HiddenMarkov(
            responsibilities[0],
            transition_counts / transition_counts.sum(1, keepdims=True),
            *run_m_step(z, responsibilities, 1e-3)[1:],
        )
        assert forward_backward(z, updated_model)[2] - log_likelihood < 1e-3 * len(z)
        assert labels[labels.series_id == series_id][
            PROBABILITY_COLUMNS
        ].to_numpy() == approx(responsibilities, abs=1e-6)

    assert {path.name for path in (tmp_path / "analysis").iterdir()} == {
        "models",
        "labels",
        "metrics",
        "sharpe_table",
        "occurrence",
    }
    predictions_df = regime_models.predict_regimes(
        spark, awkward, f"{tmp_path}/fit/models", "hmm"
    )
    assert list(to_sorted_pandas(predictions_df).regime) == list(labels.regime)
    metrics_df = regime_metrics_soft(
        spark, awkward, labels=f"{tmp_path}/analysis/labels"
    )
    assert_same_rows(metrics_df, spark.read.parquet(f"{tmp_path}/analysis/metrics"))


def test_default_models_label_every_series(spark, awkward):
    series = load_standardized_series(awkward).values()
    hmm_labels = to_sorted_pandas(regime_models.hmm_decode(spark, awkward))
    neural_labels = to_sorted_pandas(regime_models.neural_predict(spark, awkward))
    smoothed = np.vstack(
        [forward_backward(z, regime_models.DEFAULT_MARKOV)[0] for z in series]
    )
    assert hmm_labels[PROBABILITY_COLUMNS].to_numpy() == approx(smoothed, abs=1e-9)
    expected = network_probabilities(
        np.vstack(list(series)), regime_models.DEFAULT_NETWORK.parameters
    )
    assert neural_labels[PROBABILITY_COLUMNS].to_numpy() == approx(expected, abs=1e-9)
    assert list(neural_labels.regime) == list(expected.argmax(axis=1))


def test_pooled_gmm_is_fitted_on_all_rows(spark, awkward, tmp_path):
    z = np.vstack(list(load_standardized_series(awkward).values()))
    criteria = sorted(
        regime_models.gmm_model_selection(
            spark, awkward, str(tmp_path), max_regimes=3
        ).collect()
    )
    models = spark.read.parquet(f"{tmp_path}/models").orderBy("n_params").collect()
    assert criteria[0].log_likelihood == approx(
        single_gaussian_log_likelihood(z, 1e-6), rel=1e-12
    )
    assert [row.is_best for row in criteria] == [
        row.bic == min(row.bic for row in criteria) for row in criteria
    ]
    for row, model in zip(criteria, models, strict=True):
        responsibilities, log_likelihood = posteriors(
            z, model.weights, model.means, model.covariances
        )
        assert (row.n_rows, row.n_params) == (len(z), 21 * row.n_regimes - 1)
        assert (
            row.log_likelihood == approx(log_likelihood)
            and row.log_likelihood >= criteria[0].log_likelihood
        )
        assert (row.aic, row.bic) == approx(
            (
                2 * row.n_params - 2 * log_likelihood,
                row.n_params * np.log(len(z)) - 2 * log_likelihood,
            )
        )
        assert posteriors(z, *run_m_step(z, responsibilities, 1e-6))[
            1
        ] - log_likelihood < 1e-3 * len(z)


def test_pooled_kmeans_is_fitted_on_all_rows(spark, awkward, tmp_path):
    z = np.vstack(list(load_standardized_series(awkward, ddof=0).values()))
    clusters = (
        regime_models.kmeans_fit(spark, awkward, str(tmp_path))
        .toPandas()
        .sort_values("regime")
    )
    centroids = clusters[list(FIVE_FACTORS)].to_numpy()
    sq_distances = ((z[:, None] - centroids) ** 2).sum(axis=2)
    assignments = sq_distances.argmin(axis=1)
    assert list(clusters.n_rows) == list(np.bincount(assignments))
    assert clusters.inertia.to_numpy() == approx(
        np.bincount(assignments, sq_distances.min(axis=1))
    )
    assert centroids == approx(
        np.array([z[assignments == regime].mean(axis=0) for regime in range(3)]),
        abs=0.01,
    )
    assert (
        clusters.inertia.sum()
        <= 1.02 * Centres.fit(z, 3, seed=0, n_starts=100).inertia.sum()
    )
    predictions_df = regime_models.predict_shared_regimes(
        spark, awkward, str(tmp_path), "kmeans"
    )
    assert list(to_sorted_pandas(predictions_df).regime) == list(assignments)


def test_distributed_training_matches_single_node_adam(
    spark, awkward, tmp_path, monkeypatch
):
    monkeypatch.setattr(pooled, "MAX_FETCHED_PARTS", 2)
    z = np.vstack(list(load_standardized_series(awkward).values()))
    network = regime_models.DEFAULT_NETWORK
    assert network.parameters[64 + 2] == approx(np.sin(1 + 2 * 4) / 4)
    expected = [mean_entropy(z, network.parameters)]
    m = 0
    v = 0
    for step in (1, 2, 3):
        gradient = -network.entropy_and_gradient(z)[1:] / len(z)
        m = 0.9 * m + 0.1 * gradient
        v = 0.999 * v + 0.001 * gradient**2
        update = 0.01 * (m / (1 - 0.9**step)) / (np.sqrt(v / (1 - 0.999**step)) + 1e-8)
        network = replace(network, parameters=network.parameters - update)
        expected.append(mean_entropy(z, network.parameters))
    assert dict(
        regime_models.neural_fit(spark, awkward, str(tmp_path), epochs=3).collect()
    ) == approx(dict(enumerate(expected)))
    saved_model = detection.model_from_row(
        Network, spark.read.parquet(f"{tmp_path}/models").first()
    )
    assert saved_model.parameters == approx(network.parameters, abs=1e-7)
    assert spark.read.parquet(f"{tmp_path}/labels").count() == len(z)


def test_bull_bear_distances_use_all_stocks(spark, awkward):
    returns = (
        run_sql(market_data_sql.SIMPLE_RETURNS, awkward)
        .to_pandas()
        .pivot(index="trade_date", columns="ticker", values="ret")
    )
    z = z_scores(returns.drop(columns="^MKT").to_numpy(), ddof=0)

    def compute_centroid_distances(assignments: np.ndarray) -> np.ndarray:
        return np.column_stack(
            [
                np.linalg.norm(z - z[assignments == cluster].mean(axis=0), axis=1)
                for cluster in (0, 1)
            ]
        )

    labels = to_sorted_pandas(regime_analysis.bull_bear_regimes(spark, awkward))
    distances = compute_centroid_distances(labels.regime.to_numpy())
    assert list(labels.regime) == list(distances.argmin(axis=1))
    assert labels.distance.to_numpy() == approx(distances.min(axis=1), rel=1e-9)
    assert labels.p0.to_numpy() == approx(distances[:, 1] / distances.sum(axis=1))
    assert (labels.distance**2).sum() <= 1.01 * (
        compute_centroid_distances(z.sum(axis=1) > 0).min(axis=1) ** 2
    ).sum()


def test_market_feature_gmm_converges(spark, awkward):
    features = run_sql(
        f"{regime_statistics_sql.MARKET_FEATURES} ORDER BY trade_date", awkward
    ).to_pandas()
    z = z_scores(features.drop(columns="trade_date").to_numpy())
    labels = to_sorted_pandas(regime_analysis.market_feature_regimes(spark, awkward))
    responsibilities = labels[[*PROBABILITY_COLUMNS, "p3"]].to_numpy()
    updated_responsibilities, log_likelihood = posteriors(
        z, *run_m_step(z, responsibilities, 1e-6)
    )
    assert np.abs(
        updated_responsibilities - responsibilities
    ).mean() < 1e-3 and log_likelihood > single_gaussian_log_likelihood(z, 1e-6)


def test_stock_mixture_covers_every_stock_and_is_deterministic(
    spark, awkward, session_options
):
    summary = regime_analysis.stock_mixture_regimes(spark, awkward).toArrow()
    dates_per_stock = summary.group_by("ticker").aggregate([("n_dates", "sum")])[
        "n_dates_sum"
    ]
    assert (
        dates_per_stock.to_pylist() == [310] * 21
        and max(summary["n_dates"].to_pylist()) < 310
    )
    with session_options(
        {"spark.sql.shuffle.partitions": "3", "spark.sql.adaptive.enabled": "false"}
    ):
        assert_same_rows(
            regime_analysis.stock_mixture_regimes(spark, awkward),
            summary,
            tolerance=1e-7,
        )


def label_agreement(predicted, true_labels: np.ndarray) -> float:
    """Return the label accuracy for two regimes, invariant to label permutation."""
    accuracy = np.mean(np.asarray(predicted) == true_labels)
    return max(accuracy, 1 - accuracy)


def test_stock_mixture_finds_regimes_outside_top_principal_components(spark):
    """Six small sectors dominate the top principal components. Regimes differ only in which other stocks are volatile."""
    rng = np.random.default_rng(3)
    true_labels = np.arange(300) // 50 % 2
    sector_returns = np.repeat(rng.normal(size=(6, 300)), 8, axis=0) + 0.3 * rng.normal(
        size=(48, 300)
    )
    other_returns = rng.normal(size=(200, 300)) * np.where(
        np.arange(200)[:, None] % 2 == true_labels, 2, 1
    )
    returns = np.vstack([sector_returns, other_returns]) / 100
    assert (
        np.linalg.svd(z_scores(returns.T), full_matrices=False).Vh[:5, :48] ** 2
    ).sum(axis=1).min() > 0.8
    returns_df = create_df(
        spark,
        "ticker string, ret array<double>",
        [(f"T{n}", list(row)) for n, row in enumerate(returns)],
    )
    fitted = fit_cross_sectional_regimes(
        History(Calendar(tuple(map(day, range(300)))), returns_df), "gmm", 2
    )
    assert label_agreement(to_sorted_pandas(fitted.labels).regime, true_labels) == 1
    assert (
        fitted.models.where("array_max(variances) > 2 * array_min(variances)").count()
        == 200
    )


def test_pooled_kmeans_initialization_samples_rare_outliers(spark):
    df = spark.range(50_000).selectExpr(
        "id AS series_id", "0 AS trade_date", "array(IF(id = 7, 1e6, id % 2)) AS z"
    )
    with pooled.pooled(df) as pooled_rows:
        assert sorted(
            Centres.fit_pooled(pooled_rows, 3, seed=42, n_starts=1).centres.ravel()
        ) == [0, 1, 1e6]


def test_out_of_sample_labels_use_training_period_model(spark, tmp_path):
    """Held-out dates fall mostly in one regime, so fitting the model or scaler on them would split that regime."""
    rng = np.random.default_rng(4)
    true_labels = np.r_[np.arange(100) % 2, np.ones(58, int), 0, 0]
    returns = (
        rng.normal(size=(160, 5)) * np.r_[np.full(100, 0.1), np.full(60, 1.5)][:, None]
        + 6 * true_labels[:, None]
    )
    write_rows(
        tmp_path,
        "factor_returns",
        [(1, day(t - 100), *row, 0) for t, row in enumerate(returns)],
    )
    labels = to_sorted_pandas(
        regime_models.out_of_sample_regimes(spark, str(tmp_path), "kmeans", 2)
    )
    assert (
        list(labels.trade_date) == list(map(day, range(60)))
        and label_agreement(labels.regime, true_labels[100:]) == 1
    )
    z = (returns - returns[:100].mean(axis=0)) / returns[:100].std(axis=0)
    distances = np.array(
        [
            np.linalg.norm(z[100:] - z[regime:100:2].mean(axis=0), axis=1)
            for regime in (0, 1)
        ]
    )
    assert np.maximum(labels.p0, labels.p1).to_numpy() == approx(
        distances.max(axis=0) / distances.sum(axis=0)
    )


@pytest.mark.parametrize("detector", detection.DETECTORS)
def test_cli_recovers_true_regimes_from_custom_factors(spark, tmp_path, detector):
    rng = np.random.default_rng(5)
    true_labels = np.arange(120) // 40 % 2
    returns = (
        rng.normal(size=(120, 2)) / 1000 + np.where(true_labels, 0.02, -0.01)[:, None]
    )
    rows = [
        (desk, f"{day(t):%Y%m%d}", *row)
        for desk in ("north", None)
        for t, row in enumerate(returns)
    ]
    create_df(
        spark, "desk string, day string, `carry.fx` double, trend double", rows
    ).write.parquet(f"{tmp_path}/own")
    column_args = [
        "--factors",
        '["carry.fx", "trend"]',
        "--date-column",
        "day",
        "--series-column",
        "desk",
    ]
    options = [
        "--detector",
        detector,
        "--n-regimes",
        "2",
        "--hard-labels",
        "true",
        "--output",
        f"{tmp_path}/out",
    ]
    cli.main(
        [
            "own_factor_regimes",
            "--table",
            f"{tmp_path}/own",
            *column_args,
            *options,
            "--result",
            f"{tmp_path}/result",
        ]
    )
    labels = (
        spark.read.parquet(f"{tmp_path}/out/labels")
        .where("desk IS NULL")
        .toPandas()
        .sort_values("trade_date")
    )
    assert label_agreement(labels.regime, true_labels) == 1
    metrics_df = spark.read.parquet(f"{tmp_path}/result").where(
        "desk = 'north' AND factor = 'carry.fx' AND z_centre > 0"
    )
    [(n, mean, win_rate)] = metrics_df.select(
        "n_observations", "mean_return", "win_rate"
    ).collect()
    assert (n, mean, win_rate) == (
        40,
        approx(252 * returns[true_labels == 1, 0].mean()),
        1,
    )


def test_custom_factor_job_rejects_missing_columns_and_unknown_detector(spark, awkward):
    table_path = f"{awkward}/factor_returns.parquet"
    with pytest.raises(ValueError, match="lacks required columns: carry"):
        regime_analysis.own_factor_regimes(spark, table_path, ["smb", "carry"])
    with pytest.raises(ValueError, match="Unknown detector"):
        regime_analysis.own_factor_regimes(
            spark, table_path, ["smb"], detector="tea leaves"
        )


def test_three_factor_centroids_match_regime_means(spark, awkward):
    metrics = regime_analysis.three_factor_regimes(spark, awkward).toPandas()
    finite_predicate = " AND ".join(
        f"isfinite({name})" for name in ("mkt_rf", "smb", "hml")
    )
    series_groups = (
        run_sql(
            f"SELECT DISTINCT * FROM factor_returns WHERE {finite_predicate}", awkward
        )
        .to_pandas()
        .groupby("series_id")
    )
    assert set(metrics.series_id) == {
        series_id for series_id, group in series_groups if len(group) >= 30
    }
    for (series_id, factor), regimes in metrics.groupby(["series_id", "factor"]):
        returns = series_groups.get_group(series_id)[factor] / 100
        assert regimes.n_observations.sum() == len(returns)
        means = returns.mean() + returns.std(ddof=0) * regimes.z_centre.to_numpy()
        assert regimes.mean_return.to_numpy() == approx(252 * means, abs=1e-9)
