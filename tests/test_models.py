"""Tests for the models on holdout data and on synthetic data with known ground truth."""

from __future__ import annotations

from datetime import date, timedelta
from functools import cache
from random import Random

import numpy as np
import pandas as pd
import pytest
from pyspark.sql.functions import col, lit, when

from tests.building import make_ledger_entry, build_dataframe, to_sorted_tuples
from tests.comparing import assert_same_rows
from tillpoints import Inputs, Programme
from tillpoints.models import anomalies, forecast, next_month, queries, trials, uplift
from tillpoints.models.lifetime_value import lifetime_value
from tillpoints.models.recommendations import recommend
from tillpoints.session import create_literal_df


@pytest.fixture(scope="module", params=["sf0.01", "sf0.1"])
def folder(request, data_root):
    return str(data_root / request.param)


def read_ledger_history(folder) -> pd.DataFrame:
    entries = pd.read_parquet(f"{folder}/ledger_history.parquet").drop_duplicates()
    return entries.astype({"net": float, "points_accrued": float})


def roc_auc(labels: pd.Series, scores: pd.Series) -> float:
    positives = labels.sum()
    u_statistic = scores.rank()[labels == 1].sum() - positives * (positives + 1) / 2
    return u_statistic / (positives * (len(labels) - positives))


@pytest.mark.parametrize(
    "query, tolerance",
    [(queries.lapse_model, 0.15), (queries.redemption_propensity, 0.1)],
)
def test_next_month_models_predict_holdout_month(spark, folder, query, tolerance):
    predictions = query(spark, folder).toPandas().set_index("customer_id")
    labels, scores = (predictions[column] for column in predictions)
    entries = read_ledger_history(folder).dropna(subset="customer_id")
    is_holdout = entries.month == entries.month.max()
    assert sorted(predictions.index) == sorted(
        entries[~is_holdout].customer_id.unique()
    )
    expected_labels = {
        "lapsed": ~predictions.index.isin(entries[is_holdout].customer_id),
        "redeemed": predictions.index.isin(
            entries[is_holdout & (entries.entry_type == "0")].customer_id
        ),
    }
    assert (labels == expected_labels[labels.name]).all() and scores.between(0, 1).all()
    assert roc_auc(labels, scores) >= 0.68
    assert scores.mean() == pytest.approx(labels.mean(), abs=tolerance)


def test_holdout_month_does_not_leak_into_model(spark, odd_folder, tmp_path):
    ledger_df = Inputs.from_folder(spark, odd_folder).raw("ledger_history")
    altered_id = when(col("month") == 202401, "C1").otherwise(col("customer_id"))
    ledgers = {
        "as_stored": ledger_df,
        "changed": ledger_df.withColumn("customer_id", altered_id),
    }
    backtests = (
        next_month.backtest(df, "lapsed", f"{tmp_path}/{n}")
        for n, df in ledgers.items()
    )
    assert_same_rows(*(df.drop("lapsed") for df in backtests))


def test_segments_are_compact_and_deterministic(spark, folder):
    segments_df = queries.customer_segments(spark, folder)
    members = segments_df.toPandas().set_index("customer_id").sort_index()
    entries = read_ledger_history(folder)
    by_member = entries.assign(
        net=entries.net.where(entries.entry_type == "1"),
        redeems=entries.entry_type == "0",
    ).groupby("customer_id")
    visits = by_member.day.nunique()
    profile = np.c_[
        visits, by_member.net.sum().clip(lower=0) / visits, by_member.redeems.mean()
    ]
    np.testing.assert_allclose(members.drop(columns="segment"), profile, atol=1e-9)

    features = np.c_[np.log1p(profile[:, :2]), profile[:, 2]]
    features = (features - features.mean(axis=0)) / features.std(axis=0)
    centroids = np.array(
        [features[members.segment == segment].mean(axis=0) for segment in range(4)]
    )
    distances = ((features[:, None] - centroids) ** 2).sum(axis=2)
    assert (distances.argmin(axis=1) == members.segment).mean() >= 0.95
    assert ((features - centroids[members.segment]) ** 2).sum() <= 0.6 * (
        features**2
    ).sum()
    assert_same_rows(queries.customer_segments(spark, folder), segments_df)


def test_recommendations_match_or_beat_popularity_baseline(spark, folder):
    entries = read_ledger_history(folder)
    purchases = entries[(entries.entry_type == "1") & (entries.net > 0)].dropna(
        subset="customer_id"
    )
    is_holdout = purchases.month == entries.month.max()
    key_cols = ["customer_id", "product_code"]
    train, holdout = (
        set(map(tuple, purchases[mask][key_cols].values))
        for mask in (~is_holdout, is_holdout)
    )
    buyer_counts = purchases[~is_holdout].groupby("product_code").customer_id.nunique()
    best_sellers = list(buyer_counts.sort_values(ascending=False, kind="stable").index)
    baseline_hits = 0
    for member in purchases[~is_holdout].customer_id.unique():
        candidates = (code for code in best_sellers if (member, code) not in train)
        baseline_hits += sum((member, next(candidates)) in holdout for _ in range(5))

    offers = queries.reward_recommendations(spark, folder).toPandas()
    offered_pairs = set(map(tuple, offers[key_cols].values))
    assert (
        len(offered_pairs)
        == len(offers)
        == 5 * purchases[~is_holdout].customer_id.nunique()
    )
    assert not offered_pairs & train
    assert len(offered_pairs & holdout) >= baseline_hits


def test_recommender_learns_preference_for_niche_products(spark):
    rng = Random(0)
    niche_codes = [f"rare{number}" for number in range(10)]
    rows = [
        (f"C{n}", f"P{item}") for n in range(400) for item in rng.sample(range(700), 60)
    ]
    rows += [
        (f"fan{n}", code)
        for n in range(10)
        for code in niche_codes
        if code != niche_codes[n]
    ]
    purchases_df = create_literal_df(
        spark, rows, "customer_id string, product_code string"
    )
    assert (
        purchases_df.groupBy("product_code").count().where("count > 9").count() == 700
    )
    top_offers_df = recommend(purchases_df).where(
        "customer_id LIKE 'fan%' AND position = 1"
    )
    assert [
        code
        for _, code in to_sorted_tuples(top_offers_df, "customer_id", "product_code")
    ] == niche_codes


@pytest.mark.parametrize("tastes", [2, 6, 512])
def test_recommends_other_products_when_member_owns_all_cluster_products(spark, tastes):
    owned = {f"C{count}": set(range(count)) - {4} for count in range(1, 15)} | {
        "odd": {4, 20}
    }
    rows = [
        (member, f"P{item:02d}") for member, items in owned.items() for item in items
    ]
    purchases_df = create_literal_df(
        spark, rows, "customer_id string, product_code string"
    )
    offers = to_sorted_tuples(recommend(purchases_df, tastes=tastes))
    for member, items in owned.items():
        member_offers = [row for row in offers if row[0] == member]
        assert [row[1] for row in member_offers] == list(
            range(1, 1 + min(5, 15 - len(items)))
        )
        assert member_offers == sorted(member_offers, key=lambda row: (-row[3], row[2]))
        assert len({int(row[2][1:]) for row in member_offers} - items) == len(
            member_offers
        )


def test_forecast_beats_historical_mean_baseline(spark, data_root):
    folder = str(data_root / "sf0.1")
    predictions = (
        queries.points_forecast(spark, folder)
        .toPandas()
        .astype({"actual_points": float})
    )
    chain_totals = predictions.groupby(["chain_code", "day"]).sum(numeric_only=True)
    entries = read_ledger_history(folder).dropna(subset="store_code")
    train = entries[entries.day < predictions.day.min()]
    train_days = (
        pd.Timestamp(str(predictions.day.min())) - pd.Timestamp(str(entries.day.min()))
    ).days
    baseline = train.groupby("chain_code").points_accrued.sum() / train_days
    assert len(predictions) == 28 * train.groupby(["chain_code", "store_code"]).ngroups
    holdout_points = entries.points_accrued.sum() - train.points_accrued.sum()
    assert chain_totals.actual_points.sum() == pytest.approx(holdout_points)
    absolute_error = (
        (chain_totals.actual_points - chain_totals.forecast_points).abs().sum()
    )
    assert absolute_error <= 0.85 * (chain_totals.actual_points - baseline).abs().sum()


def test_forecasts_weekly_seasonality_despite_holiday_and_duplicate_load(spark):
    dates = [date(2023, 10, 2) + timedelta(offset) for offset in range(98)]
    entries = [
        make_ledger_entry(int(f"{day:%Y%m%d}"), points_accrued=10 + day.weekday())
        for day in dates
    ]
    entries += [entries[3], make_ledger_entry(20231101, "holiday", points_accrued=500)]
    predictions = forecast.backtest(
        build_dataframe(spark, "ledger_history", entries)
    ).toPandas()
    assert len(predictions) == 28
    np.testing.assert_allclose(
        predictions.forecast_points, predictions.actual_points.astype(float)
    )


def test_forecasts_store_regardless_of_history_age(spark):
    def make_daily_entries(store, first_date, points):
        days = (
            int(f"{first_date + timedelta(offset):%Y%m%d}") for offset in range(400)
        )
        return [
            make_ledger_entry(day, store_code=store, points_accrued=points)
            for day in days
        ]

    entries = make_daily_entries("open", date(2023, 1, 1), 100) + make_daily_entries(
        "long shut", date(2021, 1, 1), 20
    )
    predictions = forecast.backtest(
        build_dataframe(spark, "ledger_history", entries)
    ).toPandas()
    mean_by_store = predictions.groupby("store_code").forecast_points.mean().to_dict()
    assert mean_by_store == pytest.approx({"open": 100, "long shut": 20}, rel=0.15)


@cache
def two_months_of_value(spark, folder) -> pd.DataFrame:
    """Return end-of-November value predictions with each member's actual sales before and after."""
    ledger_df = (
        Inputs.from_folder(spark, folder).raw("ledger_history").where("month < 202312")
    )
    predictions_df = lifetime_value(
        ledger_df, Programme(), years=62 / 365, yearly_discount_rate=0
    )
    entries = read_ledger_history(folder)
    entries["net"] = entries.net.where(entries.entry_type == "1")
    train = entries[entries.month < 202312].groupby("customer_id")
    holdout = entries[entries.month >= 202312].groupby("customer_id")
    members = predictions_df.toPandas().set_index("customer_id")
    return members.assign(
        past_sales=train.net.sum(),
        sales=holdout.net.sum(),
        redeemed=holdout.points_redeemed.sum(),
    ).fillna(0)


def test_lifetime_value_predicts_holdout_months(spark, folder):
    members = two_months_of_value(spark, folder)
    assert members.expected_sales.sum() == pytest.approx(members.sales.sum(), rel=0.2)
    actual_cost = members.redeemed.sum() * 0.02625
    assert members.expected_points_cost.sum() == pytest.approx(actual_cost, rel=0.3)
    squared_error = ((members.expected_sales - members.sales) ** 2).sum()
    assert squared_error < ((members.past_sales * 62 / 122 - members.sales) ** 2).sum()


XFAIL_SMALL_SAMPLE = pytest.mark.xfail(
    reason="the rank correlation is 0.48 on these 416", strict=True
)


@pytest.mark.parametrize(
    "size", [pytest.param("sf0.01", marks=XFAIL_SMALL_SAMPLE), "sf0.1"]
)
def test_lifetime_value_ranks_members_by_holdout_sales(spark, data_root, size):
    members = two_months_of_value(spark, str(data_root / size))
    assert members.expected_sales.rank().corr(members.sales.rank()) > 0.5


def test_lifetime_value_ignores_old_anonymous_entry(spark, odd_folder):
    ledger_df = Inputs.from_folder(spark, odd_folder).raw("ledger_history")
    extended_df = ledger_df.union(
        build_dataframe(spark, "ledger_history", [make_ledger_entry(20000101, None)])
    )
    assert_same_rows(
        lifetime_value(extended_df, Programme()), lifetime_value(ledger_df, Programme())
    )


def test_lapsed_member_has_low_lifetime_value(spark):
    weeks = [
        int(f"{date(2021, 1, 4) + timedelta(weeks=week):%Y%m%d}") for week in range(150)
    ]
    visits = {f"stays{n}": weeks for n in range(5)} | {
        "left": weeks[:100],
        None: weeks[:3],
    }
    entries = [
        make_ledger_entry(day, member, net=50)
        for member, days in visits.items()
        for day in days
    ]
    rows = lifetime_value(
        build_dataframe(spark, "ledger_history", entries), Programme()
    ).collect()
    value_by_member = {row.customer_id: row.lifetime_value for row in rows}
    assert (
        value_by_member["left"] < 10 and 5000 < value_by_member["stays0"] < 3 * 52 * 50
    )


def estimate_simulated_offer_effects(spark, campaign_effect, mistyped=None):
    """Return a simulated cohort and its uplift estimates.

    Baseline spend is a confounder: it drives both offer uptake and later spend.
    """
    rng, lines = Random(0), []
    for number in range(3000):
        baseline_spend = rng.uniform(20, 200)
        line = {"day": 20240201, "customer_id": f"C{number}", "customer_type": 1}
        took_campaign, took_points = (
            rng.random() < baseline_spend / 220 for _ in range(2)
        )
        lines += [line | {"net": baseline_spend}]
        lines += [
            line | {"promo_code": "900", "product_code": f"{501:018d}"}
        ] * took_campaign
        lines += [line | {"promo_code": "1"}] * took_points
        later_net = (
            rng.gauss(baseline_spend, 10) + campaign_effect(number) * took_campaign
        )
        lines += [line | {"day": 20240301, "net": later_net}]
    lines[-1]["net"] = mistyped or lines[-1]["net"]
    sales_df = build_dataframe(
        spark, "sales_lines", [row | {"net": round(row.get("net", 0))} for row in lines]
    )
    cohort_df = uplift.build_study_cohort(
        sales_df, build_dataframe(spark, "ledger_history", []), 20240301, Programme()
    )
    return cohort_df.toPandas(), {
        row.offer: row for row in uplift.estimate_offer_uplift(cohort_df).collect()
    }


def test_uplift_detects_true_effect_but_not_spurious_effect(spark):
    _, estimates = estimate_simulated_offer_effects(spark, lambda _: 25)
    for offer, effect in ("campaign", 25), ("points", 0):
        assert estimates[offer].raw_difference > effect + 40
        assert estimates[offer].uplift_low < effect < estimates[offer].uplift_high
        assert estimates[offer].standard_error < 3


def test_outlier_is_capped_only_in_winsorised_estimates(spark):
    cohort, estimates = estimate_simulated_offer_effects(
        spark, lambda _: 25, mistyped=10**7
    )
    for offer, effect in ("campaign", 25), ("points", 0):
        estimate = estimates[offer]
        means = cohort.groupby(offer).later_net.mean()
        assert estimate.raw_difference == pytest.approx(means[1] - means[0])
        assert estimate.winsorised_raw_difference > effect + 40
        assert estimate.winsorised_uplift_low < effect < estimate.winsorised_uplift_high
        assert estimate.winsorised_standard_error < 3


def test_uplift_detects_effect_concentrated_in_top_spenders(spark):
    _, estimates = estimate_simulated_offer_effects(
        spark, lambda number: 20_000 * (number % 125 == 0)
    )
    assert (
        0
        < estimates["campaign"].uplift_low
        < 20_000 / 125
        < estimates["campaign"].uplift_high
    )


def test_trial_recovers_true_effects_with_unequal_assignment_probabilities(spark):
    rng = Random(0)
    effects = {"POINTS": 20, "LETTER": 0}
    arms = ("held_out", "offered")
    prior_sales = []
    trial_sales = []
    assignments = [
        {"customer_id": "both", "offer_code": "LETTER", "arm": arm} for arm in arms
    ]
    for number in range(4000):
        member = {"customer_id": f"C{number}"}
        baseline_spend = rng.randrange(20, 200)
        offer = rng.choice(list(effects))
        is_offered = rng.random() < baseline_spend / 220
        assignments.append(member | {"offer_code": offer, "arm": arms[is_offered]})
        prior_sales.append(member | {"net": baseline_spend})
        trial_spend = round(rng.gauss(baseline_spend, 10)) + effects[offer] * is_offered
        trial_sales += [member | {"sale_id": number, "net": trial_spend}] * (
            1 + is_offered
        )
    tables = {
        "offer_members": assignments,
        "sales_lines": prior_sales,
        "offer_sales": trial_sales,
    }
    cohort_df = trials.build_trial_cohort(
        *(build_dataframe(spark, name, rows) for name, rows in tables.items())
    )
    estimates = trials.estimate_trial_effects(cohort_df).collect()
    assert sum(row.offered_members + row.held_out_members for row in estimates) == 4000
    for row in estimates:
        assert row.raw_difference > effects[row.offer_code] + 40
        assert row.uplift == pytest.approx(effects[row.offer_code], abs=2)


def test_slightly_larger_signal_gets_higher_anomaly_score(spark):
    rows = [("01", 20240301, f"T{n}", 1000 + n / 100) for n in range(50)]
    tickets_df = create_literal_df(
        spark, rows, "chain_code string, day int, ticket_id string, x double"
    )
    signals = dict.fromkeys(anomalies.SIGNALS, lit(0.0)) | {"returned": col("x")}
    ranked = to_sorted_tuples(
        anomalies.rank_anomalies(tickets_df.withColumns(signals)), "x", "anomaly_score"
    )
    np.testing.assert_allclose(
        [score for _, score in ranked], np.log(50 / np.arange(50, 0, -1))
    )


def test_review_yield_uses_latest_resolved_review(spark):
    rows = [(n + 1, f"T{n}", 4.0 - n) for n in range(4)]
    queue_df = create_literal_df(
        spark, rows, "position bigint, ticket_id string, anomaly_score double"
    )
    verdicts = [("T0", "cleared"), ("T0", "fraud"), ("T0", "open")]
    verdicts += [("T1", "cleared"), ("lost", "fraud")]
    reviews = [
        {"review_id": n, "ticket_id": t, "verdict": v}
        for n, (t, v) in enumerate(verdicts)
    ]
    actual_df = anomalies.review_yield(
        queue_df, build_dataframe(spark, "ticket_reviews", reviews), bands=2
    )
    assert to_sorted_tuples(actual_df) == [
        (1, 2, 3.0, 2, 1, 0.5),
        (2, 2, 1.0, 0, 0, None),
    ]


def test_injected_fraud_ranks_highest_in_review_queue(spark):
    rng, sales, scans = Random(0), [], []
    for number in range(400):
        ticket = {
            "chain_code": "01",
            "day": 20240301 + number % 20,
            "ticket_id": f"T{number}",
        }
        gross = rng.randrange(10, 90)
        amounts = {
            "gross": gross,
            "ticket_total": gross,
            "discount": rng.choice([0, 0, 1]),
        }
        member = {"customer_type": 1, "card_number": f"K{number}", "product_code": "P1"}
        sales.append(ticket | amounts | member)
        scans.append([*ticket.values(), f"E{number % 7}", int(gross / 7.5), 0])
    scans[0][4] += 500
    sales[1] |= {"promo_code": "1", "discount": 300}
    sales[2] |= {"gross": -900, "ticket_total": None}
    sales += [
        sales[3] | {"ticket_id": None},
        dict.fromkeys(sales[3]) | ticket | {"ticket_id": "x"},
    ]
    columns = "chain_code string, day int, ticket_id string, cashier string, points_ticket int"
    signals_df = anomalies.ticket_signals(
        build_dataframe(spark, "sales_lines", sales),
        create_literal_df(spark, scans, f"{columns}, points_spent int"),
        build_dataframe(spark, "products", [{"product_code": "P1"}]),
        Programme(),
    )
    queue = to_sorted_tuples(
        anomalies.rank_anomalies(signals_df), "position", "ticket_id", "main_reason"
    )
    assert [row[0] for row in queue] == list(range(1, 402))
    expected_reasons = {
        "T0": "excess_points",
        "T1": "unpaid_discount",
        "T2": "returned",
    }
    assert dict(row[1:] for row in queue[:3]) == expected_reasons
