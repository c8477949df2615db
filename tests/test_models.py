"""Tests for model accuracy on held-out data, leakage past the cutoff, and saved model reuse."""

import random
from collections import Counter, defaultdict
from datetime import date, datetime
from itertools import islice

import numpy as np
import pytest
from pyspark.sql import functions as F

from tallyhouse.models import forecast, recommendations, repeat_purchase, segments
from tallyhouse.queries import sql_parts as sql
from tallyhouse.queries.revenue import DAILY_REVENUE_TREND_SQL
from tallyhouse.sources.folders import Report
from tallyhouse.sources.tables import STORED_INVOICES
from tests.support import to_multiset, invoice, invoices, item, to_records, run_sql

OCTOBER_DATE = date(2023, 10, 1)
DECEMBER_DATE = date(2023, 12, 4)


@pytest.fixture
def stored(spark, large_sample_dir):
    return STORED_INVOICES.read(spark, large_sample_dir)


def before(invoices_df, cutoff):
    return invoices_df.filter(F.to_date("invoice_date") < cutoff)


def test_identical_customers_share_a_segment(spark, tmp_path):
    invoices_df = invoices(
        spark, *(invoice(seq, item(), customer_id=seq) for seq in range(3))
    )
    assignments = to_records(
        segments.segment_customers(invoices_df, f"{tmp_path}/model")
    )
    assert [row["segment"] for row in assignments] == [0, 0, 0]


def test_predicts_repeat_buyers_without_data_leakage(
    spark, stored, large_sample_dir, tmp_path
):
    predictions_df = repeat_purchase.backtest_repeat_model(
        stored, OCTOBER_DATE, f"{tmp_path}/all"
    )
    query = f"""WITH {sql.PURCHASES}
        SELECT customer_id, count(*) FILTER (invoice_day < '2023-10-01') AS past,
            bool_or(invoice_day BETWEEN '2023-10-01' AND '2023-12-31')
        FROM purchases GROUP BY 1 HAVING past > 0"""
    assert to_multiset(predictions_df.drop("probability")) == to_multiset(
        run_sql(large_sample_dir, query)
    )

    table = predictions_df.toArrow()
    probabilities = table["probability"].to_numpy()
    labels = table["bought_again"].to_numpy()
    auc = (np.sign(probabilities[labels, None] - probabilities[~labels]).mean() + 1) / 2
    assert auc >= 0.78
    assert abs(probabilities.mean() - labels.mean()) <= 0.15
    metrics = Report(spark, f"{tmp_path}/all/report").read("quality").first()
    assert metrics.area_under_roc == pytest.approx(auc, abs=0.005)

    history_df = before(stored, OCTOBER_DATE)
    history_only_predictions_df = repeat_purchase.backtest_repeat_model(
        history_df, OCTOBER_DATE, f"{tmp_path}/past"
    )
    full_data_scores, history_only_scores = (
        dict(df.select("customer_id", "probability").collect())
        for df in (predictions_df, history_only_predictions_df)
    )
    assert history_only_scores == pytest.approx(full_data_scores, abs=1e-6)


def test_recommendations_exclude_past_purchases_and_beat_best_sellers(
    spark, stored, large_sample_dir, tmp_path
):
    query = f"""WITH {sql.ITEMS}
        SELECT DISTINCT invoice_date < '2023-10-01', customer_id, stock_code FROM items
        WHERE quantity > 0 AND stock_code NOTNULL
            AND customer_id NOTNULL AND invoice_date NOTNULL"""
    history = defaultdict(set)
    holdout = defaultdict(set)
    for is_history, customer_id, code in to_multiset(run_sql(large_sample_dir, query)):
        (history if is_history else holdout)[customer_id].add(code)
    buyer_counts = Counter(code for codes in history.values() for code in codes)
    best_sellers = sorted(buyer_counts, key=lambda code: (-buyer_counts[code], code))

    result_df = recommendations.backtest_recommender(
        stored, OCTOBER_DATE, str(tmp_path)
    )
    recommendations_by_customer = defaultdict(list)
    for customer_id, *recommendation in sorted(to_multiset(result_df)):
        recommendations_by_customer[customer_id].append(recommendation)
    assert set(recommendations_by_customer) == set(history)
    hits = best_seller_hits = 0
    for customer_id, purchased_codes in history.items():
        ranks, codes, scores = zip(*recommendations_by_customer[customer_id])
        assert ranks == tuple(range(1, 11)) and list(scores) == sorted(
            scores, reverse=True
        )
        assert (
            len({code for code in codes if code in buyer_counts} - purchased_codes)
            == 10
        )
        hits += len(holdout[customer_id].intersection(codes))
        baseline_codes = islice(
            (code for code in best_sellers if code not in purchased_codes), 10
        )
        best_seller_hits += len(holdout[customer_id].intersection(baseline_codes))
    assert hits >= 1.2 * best_seller_hits
    assert Report(spark, f"{tmp_path}/report").read("quality").first().hits == hits


def test_recommender_falls_back_for_sparse_history_and_ignores_future_purchases(
    spark, tmp_path
):
    rows = [invoice(seq, item("A"), item("B")) for seq in range(3)]
    rows += [invoice(seq, item("C"), customer_id=seq) for seq in (3, 4)]
    rows += [
        invoice(5, item("A"), item("C", -1), None, customer_id=2),
        invoice(6, item("A"), item("B"), item("C"), customer_id=4),
        invoice(
            7,
            item("B"),
            item("LATER"),
            customer_id=2,
            invoice_date=datetime(2023, 10, 1),
        ),
        invoice(8, item("UNDATED"), invoice_date=None),
        invoice(9, item("NOBODYS"), customer_id=None),
    ]
    result_df = recommendations.backtest_recommender(
        invoices(spark, *rows), OCTOBER_DATE, str(tmp_path)
    )
    assert sorted(to_multiset(result_df.drop("score"))) == [
        (1, 1, "C"),
        (2, 1, "B"),
        (2, 2, "C"),
        (3, 1, "A"),
        (3, 2, "B"),
    ]


def test_forecast_beats_flat_baseline_without_data_leakage(
    spark, stored, large_sample_dir, tmp_path
):
    report = Report(spark, str(tmp_path))
    forecast_df = forecast.backtest_forecast(stored, DECEMBER_DATE, report)
    daily_revenue = {
        row[:2]: row[3]
        for row in to_multiset(run_sql(large_sample_dir, DAILY_REVENUE_TREND_SQL))
    }
    baseline = (
        sum(
            value
            for (_, day), value in daily_revenue.items()
            if 0 < (DECEMBER_DATE - day).days <= 28
        )
        / 28
    )

    totals = defaultdict(lambda: np.zeros(2))
    for country, day, actual, predicted in to_multiset(forecast_df):
        assert actual == daily_revenue.get((country, day), 0)
        totals[day] += (float(actual), predicted)
    assert forecast_df.count() == 28 * len(
        {country for country, day in daily_revenue if day < DECEMBER_DATE}
    )
    actual, predicted = np.array(list(totals.values())).T
    mean_absolute_errors = (
        np.abs(actual - predicted).mean(),
        np.abs(actual - float(baseline)).mean(),
    )
    assert mean_absolute_errors[0] <= 0.85 * mean_absolute_errors[1]
    assert tuple(report.read("quality").first()) == pytest.approx(mean_absolute_errors)

    history_only_forecast_df = forecast.backtest_forecast(
        before(stored, DECEMBER_DATE), DECEMBER_DATE, report
    )
    assert to_multiset(history_only_forecast_df.drop("actual_revenue")) == to_multiset(
        forecast_df.drop("actual_revenue")
    )
