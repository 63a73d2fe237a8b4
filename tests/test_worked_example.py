"""Tests against hand-calculated sessions, attribution and ROI for a 13-event dataset."""

from datetime import datetime, timedelta
from decimal import Decimal

import pytest
from pytest import approx

from tests.support.results import rows_of
from tests.support.tables import (
    make_event,
    make_feed_line,
    create_df,
    make_spend,
    write_dataset,
)
from touchledger.analytics import bookings
from touchledger.jobs import mart
from touchledger.operators import attribution, decay, journeys
from touchledger.operators.models import position_based
from touchledger.plans import checks, dashboards, marts
from touchledger.plans.attribution import assisted_conversions, shapley_attribution
from touchledger.plans.journeys import channel_funnel, cohort_payback
from touchledger.schemas import CHANNEL_KEY
from touchledger.sources.warehouse import Warehouse

EVENTS = [
    make_event("e01", "u1", "2024-01-01 10:00", via="google/cpc/awareness"),
    make_event("e02", "u1", "2024-01-01 10:30", via="google/cpc/awareness"),
    make_event("e03", "u1", "2024-01-01 11:00:00.000001", via="meta/cpc/awareness"),
    make_event(
        "e04", "u1", "2024-01-01 11:05", "purchase", "meta/cpc/retargeting", "100"
    ),
    make_event("e05", "u1", "2024-01-01 11:06", via="newsletter/email/-"),
    make_event("e06", "u1", "2024-01-01 11:07", via="newsletter/email/-"),
    make_event("e07", "u1", "2024-01-01 11:08", "signup", "direct/direct/-"),
    make_event(
        "e08", "u1", "2024-01-02 09:00", "purchase", "linkedin/cpc/conversion", "50"
    ),
    make_event("e09", "u2", "2024-01-01 10:00", "signup", "tiktok/social/awareness"),
    make_event(
        "e10", "u2", "2024-01-02 10:00", "purchase", "tiktok/social/retargeting", "20"
    ),
    make_event(
        "e11", None, "2024-01-01 10:00", "purchase", "google/cpc/awareness", "5"
    ),
    make_event("e12", "u3", "2024-01-01 10:00", via="meta/cpc/awareness"),
    make_event("e13", "u3", None, "purchase", "meta/cpc/awareness", "7"),
]
SPEND = [
    make_spend("2024-01-01", "google/cpc/awareness", "30"),
    make_spend("2024-01-01", "google/cpc/awareness", "10"),
    make_spend("2024-01-01", "newsletter/email/-", "9"),
    make_spend("2024-01-01", "tiktok/social/awareness", "0"),
    make_spend("2024-01-05", "google/cpc/awareness", "99"),
    make_spend("2024-01-02", "linkedin/cpc/conversion", "10"),
]


@pytest.fixture(scope="module")
def folder(tmp_path_factory):
    return write_dataset(
        tmp_path_factory.mktemp("example"), web_events=EVENTS, ad_spend=SPEND
    )


@pytest.fixture(scope="module")
def table(spark, folder):
    warehouse = Warehouse.scratch(spark)
    marts.build_mart(spark, folder, warehouse)
    return warehouse.mart.read


def test_sessions_split_only_on_timeout_or_campaign_change(table):
    sessions = table(mart.SESSIONS)
    assert rows_of(sessions, "session_id", "entry_source", "session_end") == [
        ("_1", "google", datetime(2024, 1, 1, 10)),
        ("u1_1", "google", datetime(2024, 1, 1, 10, 30)),
        ("u1_2", "meta", datetime(2024, 1, 1, 11, 0, 0, 1)),
        ("u1_3", "meta", datetime(2024, 1, 1, 11, 5)),
        ("u1_4", "newsletter", datetime(2024, 1, 1, 11, 8)),
        ("u1_5", "linkedin", datetime(2024, 1, 2, 9)),
        ("u2_1", "tiktok", datetime(2024, 1, 1, 10)),
        ("u2_2", "tiktok", datetime(2024, 1, 2, 10)),
        ("u3_1", "meta", datetime(2024, 1, 1, 10)),
    ]


def test_conversions_with_null_user_or_timestamp_have_no_session_or_touchpoints(table):
    sessions = dict(rows_of(table(mart.CONVERSIONS), "conversion_id", "session_id"))
    assert list(sessions.values()) == [
        "u1_3",
        "u1_4",
        "u1_5",
        "u2_1",
        "u2_2",
        None,
        None,
    ]
    touch_counts = table(mart.TOUCHPOINTS).groupBy("conversion_id").count()
    assert dict(rows_of(touch_counts)) == {
        "e04": 3,
        "e07": 4,
        "e08": 5,
        "e09": 1,
        "e10": 2,
    }


def test_single_touch_models(table):
    columns = ("conversion_id", "utm_campaign", "credit_revenue")
    assert {row[1] for row in rows_of(table(mart.FIRST), *columns)} == {"awareness"}
    assert rows_of(table(mart.LAST), *columns) == [
        ("e04", "retargeting", 100),
        ("e07", None, 0),
        ("e08", "conversion", 50),
        ("e09", "awareness", 0),
        ("e10", "retargeting", 20),
    ]


def _weights(credit, conversion_id):
    conversion_credit = credit.where(credit.conversion_id == conversion_id)
    return [weight for _, weight in rows_of(conversion_credit, "touch_order", "weight")]


@pytest.mark.parametrize(
    "conversion, weights",
    [
        ("e09", [1]),
        ("e10", [0.5, 0.5]),
        ("e04", [0.4, 0.2, 0.4]),
        ("e07", [0.4, 0.1, 0.1, 0.4]),
        ("e08", [0.4, 0.2 / 3, 0.2 / 3, 0.2 / 3, 0.4]),
    ],
)
def test_position_weights(table, conversion, weights):
    assert _weights(table(mart.POSITION), conversion) == approx(weights)


def test_position_weights_are_configurable(spark):
    events = create_df(spark, "web_events", EVENTS)
    credit = attribution.credit_table(
        journeys.from_events(events), position_based(0.2, 0.2, 0.6)
    )
    assert _weights(credit, "e07") == approx([0.2, 0.1, 0.1, 0.6])
    assert _weights(credit, "e10") == approx([0.25, 0.75])
    with pytest.raises(ValueError, match="add up to 1"):
        position_based(0.5, 0.5, 0.5)


def test_roi_repeats_credit_per_spend_row_and_never_matches_null_keys(table):
    roi = table(mart.ROI)
    first_day = roi.where("date = '2024-01-01'").drop("date", "utm_medium")
    expected = [
        ("google", "awareness", 0.8, 0.4, 40, 10, 12.5, 25, 4),
        ("google", "awareness", 0.8, 0.4, 40, 30, 37.5, 75, 1.3333),
        ("meta", "awareness", 0.3, 0.2, 20, 0, 0, 0, None),
        ("meta", "retargeting", 0.5, 0.4, 40, 0, 0, 0, None),
        ("newsletter", None, 0.4, 0, 0, 0, 0, None, None),
        ("tiktok", "awareness", 1, 0, 0, 0, 0, None, None),
    ]
    assert rows_of(first_day) == [approx(row) for row in expected]
    assert roi.count() == 13


def test_kpis_do_not_double_count_credit_or_cost(spark, folder):
    (kpis,) = rows_of(dashboards.kpi_overview(spark, folder))
    assert kpis == approx((5, 3, 170, 50, 10, 50 / 3, 3.4))


def test_single_touch_roi_includes_only_credited_rows(spark, folder):
    roi = dashboards.channel_roi(spark, folder, "first_touch").where(
        "date = '2024-01-02'"
    )
    assert rows_of(roi, "utm_source", "revenue") == [("google", 50), ("tiktok", 20)]
    with pytest.raises(ValueError, match="must be one of"):
        dashboards.channel_roi(spark, folder, "best_touch")


def test_roi_filters_are_optional(spark, folder):
    meta_roi = dashboards.sliced_roi(spark, folder, None, None, ["meta"], None, None)
    assert [row[0] for row in rows_of(meta_roi, "conversions")] == approx(
        [0.2 / 3, 0.2 / 3, 0.3, 0.5]
    )


def test_lookback_boundary_is_inclusive(spark):
    events = create_df(spark, "web_events", EVENTS)
    assert _weights(
        attribution.credit_within_lookback(events, timedelta(days=1)), "e10"
    ) == [0.5, 0.5]
    shorter_lookback = timedelta(days=1, microseconds=-1)
    assert _weights(
        attribution.credit_within_lookback(events, shorter_lookback), "e10"
    ) == [1]


@pytest.mark.parametrize(
    "half_life, earlier", [(timedelta(days=1), 1 / 3), (timedelta(seconds=1), 0)]
)
def test_time_decay_weights_are_numerically_stable(spark, half_life, earlier):
    credit = decay.time_decay(create_df(spark, "web_events", EVENTS), half_life)
    weights = rows_of(credit.where("conversion_id = 'e10'"), *CHANNEL_KEY, "weight")
    assert [row[-1] for row in weights] == approx([earlier, 1 - earlier])


def test_shapley_splits_credit_across_distinct_channels(spark, folder):
    expected = [
        ("google", 3, 13 / 12, 62.5),
        ("linkedin", 1, 1 / 4, 12.5),
        ("meta", 3, 13 / 12, 62.5),
        ("newsletter", 2, 7 / 12, 12.5),
        ("tiktok", 2, 2, 20),
    ]
    shapley_df = shapley_attribution(spark, folder).drop("utm_medium")
    assert rows_of(shapley_df) == [approx(row) for row in expected]


def test_counts_first_touch_last_touch_and_assisted_conversions(spark, folder):
    assert rows_of(assisted_conversions(spark, folder).drop("utm_medium")) == [
        ("google", "awareness", 3, 0, 3, 150, None),
        ("linkedin", "conversion", 0, 1, 0, 0, 0),
        ("meta", "awareness", 0, 0, 3, 150, None),
        ("meta", "retargeting", 0, 1, 2, 50, 2),
        ("newsletter", None, 0, 1, 1, 50, 1),
        ("tiktok", "awareness", 2, 1, 1, 20, 1),
        ("tiktok", "retargeting", 0, 1, 0, 0, 0),
    ]


def test_users_are_grouped_by_acquisition_channel(spark, folder):
    assert rows_of(
        channel_funnel(spark, folder).drop("utm_medium", "utm_campaign")
    ) == [
        ("google", 1, 1, 1, 1, 1, 1),
        ("meta", 1, 0, 0, 0, 0, None),
        ("tiktok", 1, 1, 1, 1, 1, 1),
    ]
    assert rows_of(
        cohort_payback(spark, folder), "utm_source", "revenue", "cost", "payback"
    ) == [
        ("google", 150, 139, approx(150 / 139)),
        ("meta", 0, 0, None),
        ("tiktok", 20, 0, None),
    ]


def test_roi_by_touch_date_includes_spend_without_credit(spark, folder):
    middle_weight = 0.2 / 3
    expected = [
        (1, "google", 1.2, 60, 40),
        (1, "meta", 0.3 + middle_weight, 20 + 50 * middle_weight, 0),
        (1, "meta", 0.5 + middle_weight, 40 + 50 * middle_weight, 0),
        (1, "newsletter", 0.4 + middle_weight, 50 * middle_weight, 0),
        (1, "tiktok", 1.5, 10, 0),
        (2, "linkedin", 0.4, 20, 10),
        (2, "tiktok", 0.5, 10, 0),
        (5, "google", 0, 0, 99),
    ]
    roi = dashboards.roi_by_touch_date(spark, folder)
    actual_df = roi.selectExpr(
        "day(date)", "utm_source", "conversions", "revenue", "cost"
    )
    assert rows_of(actual_df) == [approx(row) for row in expected]


def test_roi_cube_computes_daily_and_grand_totals(spark, folder):
    totals = dashboards.roi_cube(spark, folder).where("rolled_up IN (7, 15)")
    metrics = rows_of(totals, "rolled_up", "cost", "conversions", "revenue")
    assert metrics == [
        approx(row) for row in [(7, 10, 2, 70), (7, 40, 3, 100), (15, 50, 5, 170)]
    ]


def test_each_audit_detects_injected_anomaly(spark, tmp_path):
    misspelled_event = make_event(
        "e15", "u4", "2024-01-01 10:00", via="Google /cpc/awareness"
    )
    baseline_spend = [
        make_spend(f"2024-01-0{day}", "meta/cpc/awareness", "2") for day in range(1, 8)
    ]
    data_dir = write_dataset(
        tmp_path,
        web_events=[*EVENTS, EVENTS[3] | {"event_id": "e14"}, misspelled_event],
        ad_spend=[
            *baseline_spend,
            make_spend("2024-01-08", "meta/cpc/awareness", "11"),
        ],
        event_feed=[make_feed_line(n, EVENTS[n], "2024-01-03") for n in (0, 3, 7, 9)],
    )
    assert rows_of(checks.double_fired_events(spark, data_dir).drop("date")) == [
        ("purchase", 1, 100)
    ]
    variants = rows_of(checks.utm_spelling_variants(spark, data_dir))
    assert variants == [("utm_source", "Google ", "google", 1, 0)]
    assert rows_of(checks.spend_spikes(spark, data_dir), "cost", "factor") == [
        (11, 5.5)
    ]
    delays = checks.feed_lateness(spark, data_dir).drop("received_on")
    assert rows_of(delays) == [(1, 2, 2, 0.5), (2, 2, 1, 1)]


def test_booking_cost_is_prorated_without_rounding_loss(spark):
    booking = {
        "spend_date": "2024-01-31",
        "acquisition_cost": "-1.01",
        "duration": "3 Days",
    }
    daily_costs = bookings.prorate_booking_cost(
        create_df(spark, "spend_export", [booking])
    )
    assert rows_of(daily_costs.selectExpr("string(date)", "cost", "booked_cost")) == [
        ("2024-01-31", Decimal("-0.35"), Decimal("-1.01")),
        ("2024-02-01", Decimal("-0.33"), 0),
        ("2024-02-02", Decimal("-0.33"), 0),
    ]
