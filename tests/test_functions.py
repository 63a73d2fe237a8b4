"""Test column expressions on synthetic edge-case and malformed strings."""

from datetime import date, datetime, timedelta
from decimal import Decimal

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, transform

from touchledger.functions import channels, text, times
from touchledger.runtime import create_small_df


@pytest.fixture
def check(spark):
    """Return a helper asserting that a string column expression maps dict keys to their values."""

    def assert_maps(expression, expected):
        input_df = create_small_df(spark, "value string", value=list(expected))
        result = input_df.select(
            "value", expression(col("value")).alias("result")
        ).toArrow()
        assert dict(zip(*result.to_pydict().values())) == expected

    return assert_maps


def test_only_exact_missing_markers_become_null(check):
    unchanged = {value: value for value in ("NONE", " ", " NA", "Null", "0")}
    check(
        lambda _: text.field("value"),
        dict.fromkeys([None, *text.MISSING_MARKERS]) | unchanged,
    )


def test_parses_numbers(check):
    valid = {
        "01": 1,
        " 45.5 ": 45.5,
        "1.5e2": 150,
        "+.5": 0.5,
        "-5.": -5,
        "1e-999999999": 0,
    }
    invalid = [
        "$40.00",
        "1,200",
        "3+",
        "1d",
        "0x1",
        "٣",
        "inf",
        "1\n",
        "\t1",
        ".",
        "1e15",
        "1e999",
    ]
    check(text.read_number, valid | dict.fromkeys(invalid))


def test_money_rounds_half_away_from_zero(check):
    amounts = {
        "2.675": "2.68",
        "-0.005": "-0.01",
        "0.00499999999999999999999": "0",
        "1.5e2": "150",
        "999999999999999.99": "999999999999999.99",
        "1e-999999999": "0",
        "0e999999999": "0",
    }
    check(
        text.read_money,
        {raw: Decimal(value) for raw, value in amounts.items()} | {"x": None},
    )


def test_parses_currency(check):
    amounts = {
        "-$1,204.50": Decimal("-1204.5"),
        " $7 ": 7,
        "1,000,000.005": Decimal("1000000.01"),
    }
    invalid = ["12,50", "9.00 EUR", "$-3", "$.5", "1234,567", "$1,000,000,000,000,000"]
    check(text.read_currency, amounts | dict.fromkeys(invalid))


def test_parses_dates(check):
    invalid = [
        "2021-02-29",
        "2021-1-1",
        "01/02/2021",
        " 2021-01-01",
        "2021-01-01T",
        "0000-01-01",
    ]
    check(text.read_date, {"2020-02-29": date(2020, 2, 29)} | dict.fromkeys(invalid))


def test_parses_timestamps(check):
    valid = ["2021-03-14 02:30:00", "2021-01-01 23:59:59.000001"]
    invalid_suffixes = [
        "T10:00:00",
        " 24:00:00",
        " 10:00:60",
        " 10:00",
        " 10:00:00.1234567",
        " 10:00:00Z",
    ]
    expected = {value: datetime.fromisoformat(value) for value in valid}
    check(
        text.read_timestamp,
        expected | {"2021-01-01" + suffix: None for suffix in invalid_suffixes},
    )


def test_parses_boolean_flags(check):
    true_values = ["1", "1.0", "01", " YES\u00a0", "y", "True"]
    false_values = [None, "", "0", "2", "1d", "t"]
    check(
        text.read_flag,
        dict.fromkeys(true_values, True) | dict.fromkeys(false_values, False),
    )


def test_splits_and_unquotes_csv_fields(check):
    check(
        lambda line: F.slice(
            transform(text.split_csv_fields(line), text.unquoted), 1, 3
        ),
        {
            "a,, b": ["a", "", " b"],
            '"a,b","say ""hi""",': ["a,b", 'say "hi"', ""],
            '5" disk,"",c': ['5" disk', "", "c"],
            'a,b,"open, never closed': ["a", "b", "open, never closed"],
        },
    )


def test_normalises_campaign_names(check):
    names = {
        "Pay-Per/Click|2": "pay_per_click_2",
        "a__b_": "a_b",
        "Über  Straße": "über_straße",
        "日本語 キャンペーン": "日本語_キャンペーン",
        "x²½ Ⅷ": "x²½_ⅷ",
        "word " * 5000: "_".join(["word"] * 5000),
    }
    check(
        channels.utm_campaign,
        names | dict.fromkeys([None, "", " -- "], "unknown_campaign"),
    )


def test_maps_channel_names_to_utm_sources(check):
    sources = {
        "\tFacebook\u00a0": "meta",
        "ORGANIC": "google",
        "Google Ads": "google ads",
    }
    direct = dict.fromkeys([None, " ", "(None)"], "direct")
    check(
        lambda name: channels.utm_source(channels.normalise_channel_name(name)),
        sources | direct,
    )


def test_infers_medium_from_campaign_type_only_for_unknown_sources(check):
    media = {
        "Organic EMAIL": "email",
        "social organic": "organic",
        "Influencers": "social",
    }
    check(
        lambda campaign_type: channels.utm_medium(lit("radio"), campaign_type),
        media | {None: "other"},
    )
    check(
        lambda campaign_type: channels.utm_medium(lit("search"), campaign_type),
        dict.fromkeys(media, "cpc"),
    )


def test_extracts_landing_page_and_referrer_host_from_urls(check):
    check(channels.landing_page, {"/A?x#y": "/A", "/b#c?d": "/b", "?q": "", None: None})
    hosts = {
        "HTTP://Blog.Example:80/a": "blog.example",
        "a://": "",
        "blog.example/a": None,
    }
    check(channels.referrer_host, hosts)


def test_time_arithmetic_ignores_daylight_saving(check):
    midnight = times.timestamp_literal(date(2021, 3, 14))
    check(
        lambda value: times.seconds_between(midnight, text.read_timestamp(value)),
        {"2021-03-14 04:00:00.5": Decimal("14400.5")},
    )
    check(
        lambda value: times.period_start(
            text.read_timestamp(value), timedelta(hours=1)
        ),
        {
            "2021-03-14 02:30:00": datetime(2021, 3, 14, 2),
            "1969-12-31 23:59:59": datetime(1969, 12, 31, 23),
            None: None,
        },
    )
