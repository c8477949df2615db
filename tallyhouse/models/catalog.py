"""Registry that maps each model name to its training and inference functions."""

from collections.abc import Callable
from datetime import date
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyhouse.functions.invoices import invoice_day
from tallyhouse.models.anomalies import Habits, fit_habits, flag_unusual
from tallyhouse.models.pipelines import load_pipeline, save_pipeline
from tallyhouse.models.recommendations import Recommender, fit_recommender, recommend
from tallyhouse.models.repeat_purchase import predict_repeat, train_repeat_model
from tallyhouse.models.segments import assign_segments, fit_segments
from tallyhouse.reports.customers import compute_rfm_metrics
from tallyhouse.workspace import checkpoint


class Model(NamedTuple):
    """Functions taking stored invoices and a model path: ``train`` saves, ``apply`` loads."""

    train: Callable[[DataFrame, str], None]
    apply: Callable[[DataFrame, str], DataFrame]


def get_next_cutoff(invoices: DataFrame) -> date:
    """Return the day after the latest invoice date."""
    cutoff = invoices.agg(F.date_add(F.max(invoice_day()), 1)).first()[0]
    if cutoff is None:
        raise ValueError("There is no dated invoice to go by")
    return cutoff


def _train_segments(invoices: DataFrame, path: str) -> None:
    save_pipeline(
        invoices.sparkSession,
        fit_segments(checkpoint(compute_rfm_metrics(invoices))),
        path,
    )


def _apply_segments(invoices: DataFrame, path: str) -> DataFrame:
    return assign_segments(
        load_pipeline(invoices.sparkSession, path), compute_rfm_metrics(invoices)
    )


def _train_repeats(invoices: DataFrame, path: str) -> None:
    train_repeat_model(invoices, get_next_cutoff(invoices), path)


def _apply_repeats(invoices: DataFrame, path: str) -> DataFrame:
    model = load_pipeline(invoices.sparkSession, path)
    return predict_repeat(model, invoices, get_next_cutoff(invoices)).drop(
        "bought_again"
    )


MODELS = {
    "segments": Model(_train_segments, _apply_segments),
    "repeat-purchase": Model(_train_repeats, _apply_repeats),
    "recommendations": Model(
        lambda invoices, path: fit_recommender(invoices).save(path),
        lambda invoices, path: recommend(
            Recommender.load(invoices.sparkSession, path), invoices
        ),
    ),
    "unusual-invoices": Model(
        lambda invoices, path: fit_habits(invoices).save(path),
        lambda invoices, path: flag_unusual(
            Habits.load(invoices.sparkSession, path), invoices
        ),
    ),
}
