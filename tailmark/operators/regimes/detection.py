"""Fit regime models to many series, and label dates with the fitted models.

Labels have the columns series_id, trade_date, ``regime`` and an array of ``probabilities``. A series has one
row per date, so the calendar length bounds the number of rows a task holds in memory at once.
"""

import dataclasses
from collections.abc import Collection, Iterator, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from tailmark.functions.arrays import as_lists, as_matrix
from tailmark.operators.regimes.features import fit_scaling, standardize
from tailmark.operators.regimes.kmeans import Centres, assign_nearest_centre
from tailmark.operators.regimes.markov import HiddenMarkov
from tailmark.operators.regimes.mixture import Mixture
from tailmark.operators.regimes.neural import Network
from tailmark.runtime import checkpoint, spread

Model = Mixture | HiddenMarkov | Centres | Network

DETECTORS = {"gmm": Mixture, "hmm": HiddenMarkov, "kmeans": Centres}
SEED = 42

# Series with fewer rows are excluded from per-series fits.
MIN_ROWS = 30

_LABEL_FIELDS = "trade_date date, regime int, probabilities array<double>"
_LABELS_SCHEMA = f"series_id bigint, {_LABEL_FIELDS}"


def get_model_class(detector: str) -> type:
    if detector not in DETECTORS:
        raise ValueError(
            f"Unknown detector {detector!r}; choose from {', '.join(DETECTORS)}."
        )
    return DETECTORS[detector]


@dataclass(frozen=True)
class FittedRegimes:
    """Model parameters (one row per series) and regime labels for the training dates."""

    models: DataFrame
    labels: DataFrame


def fit_each_series(
    features: DataFrame,
    detector: str,
    n_regimes: int,
    seed: int = SEED,
    min_rows: int = MIN_ROWS,
    **fit_kwargs,
) -> FittedRegimes:
    """Fit a model to ``z`` for each series with at least ``min_rows`` rows, passing ``fit_kwargs`` to its ``fit``."""
    model_class = get_model_class(detector)
    field_names = StructType.fromDDL(model_class.SCHEMA).names
    schema = StructType.fromDDL(
        f"series_id bigint, {model_class.SCHEMA}, labels array<struct<{_LABEL_FIELDS}>>"
    )
    arrow_schema = to_arrow_schema(schema)

    def fit_series(series: pa.Table) -> pa.Table:
        if len(series) < min_rows:
            return arrow_schema.empty_table()
        series = series.sort_by("trade_date")
        model = model_class.fit(as_matrix(series["z"]), n_regimes, seed, **fit_kwargs)
        labels = (
            _predict_labels(series, model)
            .drop_columns("series_id")
            .to_struct_array()
            .combine_chunks()
        )
        parameters = [[value] for value in _attributes_to_lists(model, field_names)]
        nested_labels = pa.ListArray.from_arrays([0, len(labels)], labels)
        return pa.table(
            [series["series_id"][:1], *parameters, nested_labels], schema=arrow_schema
        )

    fitted = checkpoint(
        spread(features, "series_id")
        .groupBy("series_id")
        .applyInArrow(fit_series, schema)
    )
    return FittedRegimes(
        fitted.drop("labels"), fitted.select("series_id", F.inline("labels"))
    )


def detect_regimes(
    rows: DataFrame,
    columns: Collection[str],
    detector: str,
    n_regimes: int,
    **fit_kwargs,
) -> FittedRegimes:
    """Standardize ``columns`` and fit a model per series. Scaling parameters are stored with each model."""
    scaling = fit_scaling(rows, columns)
    fitted = fit_each_series(
        _standardize_for_detector(rows, columns, scaling, detector),
        detector,
        n_regimes,
        **fit_kwargs,
    )
    return FittedRegimes(fitted.models.join(scaling, "series_id"), fitted.labels)


def predict_each_series(
    rows: DataFrame, columns: Collection[str], models: DataFrame, detector: str
) -> DataFrame:
    """Label each series using its model and scaling from ``detect_regimes``. Series without a model are dropped."""
    model_class = get_model_class(detector)
    empty_labels = to_arrow_schema(StructType.fromDDL(_LABELS_SCHEMA)).empty_table()

    def predict_series(series: pa.Table, model_table: pa.Table) -> pa.Table:
        if not len(series):
            return empty_labels
        return _predict_labels(
            series.sort_by("trade_date"),
            model_from_row(model_class, model_table.to_pylist()[0]),
        )

    grouped_features = _standardize_for_detector(
        rows, columns, _require_fitted(models), detector
    ).groupBy("series_id")
    grouped_models = models.withColumnRenamed("series_id", "fitted_series").groupBy(
        "fitted_series"
    )
    return grouped_features.cogroup(grouped_models).applyInArrow(
        predict_series, _LABELS_SCHEMA
    )


def predict(features: DataFrame, model: Model | None) -> DataFrame:
    """Label all series from ``z`` with one shared model. Only a hidden Markov model requires grouping by series."""
    model = _require_fitted(model)
    if isinstance(model, HiddenMarkov):

        def predict_series(series: pa.Table) -> pa.Table:
            return _predict_labels(series.sort_by("trade_date"), model)

        return (
            spread(features, "series_id")
            .groupBy("series_id")
            .applyInArrow(predict_series, _LABELS_SCHEMA)
        )

    def predict_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in filter(len, batches):
            yield from _predict_labels(batch, model).to_batches()

    return features.mapInArrow(predict_batches, _LABELS_SCHEMA)


def label_by_magnitude(
    rows: DataFrame, column: str, thresholds: Sequence[float]
) -> DataFrame:
    """Set ``regime`` to the number of ascending thresholds that ``abs(column)`` exceeds. Requires no fitting."""
    return rows.withColumn(
        "regime",
        F.expr(
            " + ".join(
                f"int(abs({column}) > {float(threshold)}D)" for threshold in thresholds
            )
        ),
    )


def soft_label_by_magnitude(
    rows: DataFrame, column: str, magnitudes: Sequence[float]
) -> DataFrame:
    """Add ``probabilities`` by inverse distance from ``abs(column)`` to each typical magnitude. Requires no fitting."""
    assigned = assign_nearest_centre(
        rows, F.array(F.abs(column)), [[magnitude] for magnitude in magnitudes]
    )
    return assigned.drop("regime", "distance")


def with_probability_columns(labels: DataFrame, n_regimes: int) -> DataFrame:
    """Replace the ``probabilities`` array with one column per regime: p0, p1 and so on."""
    return labels.withColumns(
        {f"p{i}": F.get("probabilities", i) for i in range(n_regimes)}
    ).drop("probabilities")


def models_to_dataframe(spark: SparkSession, models: Sequence[Model]) -> DataFrame:
    """Serialize models of the same class to one row each. Use ``model_from_row`` to deserialize them."""
    schema = StructType.fromDDL(models[0].SCHEMA)
    rows = [
        dict(zip(schema.names, _attributes_to_lists(model, schema.names)))
        for model in models
    ]
    return spark.createDataFrame(
        pa.Table.from_pylist(rows, to_arrow_schema(schema)), schema
    )


def model_from_row(model_class: type, row: dict) -> Model:
    """Deserialize a model from a row of a models table."""
    values = {field.name: row[field.name] for field in dataclasses.fields(model_class)}
    return model_class(
        **{
            name: np.array(value) if isinstance(value, list) else value
            for name, value in values.items()
        }
    )


def _standardize_for_detector(
    rows: DataFrame, columns: Collection[str], scaling: DataFrame, detector: str
) -> DataFrame:
    """Standardize using the population standard deviation for k-means and the sample standard deviation otherwise."""
    return standardize(
        rows, columns, scaling, sample=get_model_class(detector) is not Centres
    )


def _require_fitted(model):
    if model is None:
        raise ValueError("No fitted model was given; fit one before predicting.")
    return model


def _attributes_to_lists(model: Model, names: Sequence[str]) -> list:
    return [np.asarray(getattr(model, name)).tolist() for name in names]


def _predict_labels(rows: pa.Table | pa.RecordBatch, model: Model) -> pa.Table:
    regimes, probabilities = model.predict(as_matrix(rows["z"]))
    labels = {
        "regime": regimes.astype(np.int32),
        "probabilities": as_lists(probabilities),
    }
    return pa.table(
        {"series_id": rows["series_id"], "trade_date": rows["trade_date"], **labels}
    )
