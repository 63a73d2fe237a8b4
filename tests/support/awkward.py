"""A small, fully synthetic dataset with a high proportion of edge cases.

It includes tied timestamps, gaps equal to the session timeout, nulls in every column, names that
differ only in case, two high-volume users (a bot and a terminal), and deliberately malformed text.
"""

from datetime import datetime, timedelta
from decimal import Decimal
from random import Random

from tests.support.tables import (
    SCHEMAS,
    SPEND_HEADER,
    parse_channel,
    make_event,
    make_feed_line,
    make_spend_file,
)

USERS = [None, "", "_", "u", "u_1", "U", "ü", "顧客", "🙂", *map(str, range(25))]
CHANNELS = [
    "google/cpc/awareness",
    "google/cpc/brand_search",
    "Google/cpc/awareness",
    "google /CPC/Awareness",
    "meta/cpc/retargeting",
    "meta/cpc/awareness",
    "meta > google/cpc/-",
    "(none)/-/-",
    "-/-/-",
    "//",
    "direct/direct/-",
    "newsletter/email/特売",
]
EVENT_TYPES = ["page_view"] * 5 + [
    "purchase",
    "purchase",
    "signup",
    "add_to_cart",
    "Purchase",
    None,
]
AMOUNTS = [None, None, "0", "-12.50", "0.01", "19.99", "250", "1204.55"]
PAGES = [
    None,
    "",
    "https://shop.example/",
    "https://shop.example/A?x=1#y",
    "/b#c?d",
    "?q",
]
REFERRERS = [
    None,
    "",
    "blog.example/a",
    "HTTPS://Blog.Example:8/a",
    "a://",
    "x?u=ftp://y.example",
]
# Daylight saving time starts on March 14 in the test time zone, so 02:00 does not exist that day.
BOUNDARY_DATES = [
    "01-04",
    "01-31",
    "02-01",
    "02-03",
    "03-01",
    "03-02",
    "03-14",
    "03-31",
    "04-01",
]

NUMBER_STRINGS = [
    None,
    "",
    "NaN",
    "0",
    "1",
    "01",
    "1.0",
    "2",
    " 45.5 ",
    "-3",
    "+7",
    ".5",
    "5.",
    "1.5e2",
    "1e-30",
    "0.005",
    "-2.675",
    "1e15",
    "1d",
    "0x1",
    "1,200",
    "12,50",
    "3+",
    "٣",
    "inf",
    "\t1",
    "$40.00",
    "-$1,204.505",
    "$-3",
    "$1,23",
    " $7 ",
    "9.00 EUR",
]
DATE_STRINGS = [
    None,
    "",
    "n/a",
    "2021-01-01",
    "2021-01-01",
    "2021-01-01",
    "2021-03-14",
    "2021-02-29",
    "2021-1-1",
    "01/02/2021",
    " 2021-01-01",
    "2021-01-01 00:00:00",
    "0001-01-01",
    "1582-10-10",
    "9999-12-31",
]
TIMESTAMP_STRINGS = [
    "2021-03-14 02:30:00",
    "2021-03-01T10:00:00",
    "2021-03-01 24:00:00",
    "2021-03-01",
    "NA",
    "0001-01-01 00:00:00",
    "1899-12-30 00:00:00",
    "9999-12-31 23:59:59.999999",
]
NAMES = [
    None,
    "",
    " ",
    "None",
    "NONE",
    "Null",
    "N/A",
    "nan",
    "Facebook",
    "\tGOOGLE\u00a0",
    "(direct)",
    "Email",
    "LinkedIn",
    "TikTok",
    "Organic/Brand",
    "E-mail | Promo",
    "Social email",
    "Influencer",
    " -- ",
    "a__b_",
    "Über  Straße",
    "日本語 キャンペーン",
    "x²½ Ⅷ",
    'say "hi", ok',
    "two\nlines",
    "back\\slash",
    "#tag",
]
SPEND_CONTENTS = [
    "",
    "\n",
    SPEND_HEADER,
    "Date,utm_source,utm_medium,utm_campaign,cost\n2021-03-01,google,cpc,awareness,1\n",
    "date,cost\n2021-03-01,1\n\n2021-03-02,2",
    'cost,"date",x,utm_campaign,utm_medium,utm_source,cost\r\n1.005,2021-03-01,,"a,b",cpc,g,9\r\n',
    SPEND_HEADER
    + '2021-03-01,google,cpc,"the ""quiet"" sale","2.50",extra\n,,,,\n2021-03-02\n \n',
]


def generate_tables(seed=0):
    """Generate rows for all six input tables, keyed by table name."""
    rng = Random(seed)
    events = web_events(rng)
    return {
        "web_events": events,
        "ad_spend": _generate_ad_spend(rng),
        "event_feed": _generate_event_feed(rng, events),
        "spend_files": _generate_spend_files(rng),
        "campaign_export": _export(rng, "campaign_export"),
        "spend_export": _export(rng, "spend_export"),
    }


def web_events(rng):
    """Generate unordered events, split evenly among regular users, the bot and the terminal."""
    events = [_generate_event(rng, rng.choice(USERS)) for _ in range(300)]
    events += [_generate_event(rng, "bot") for _ in range(300)]
    for _ in range(15):
        base_event = _generate_event(rng, "terminal")
        for _ in range(20):
            event_ts = base_event["event_ts"] and base_event["event_ts"] + timedelta(
                minutes=rng.randrange(25)
            )
            session_fields = {
                "event_ts": event_ts,
                "utm_campaign": base_event["utm_campaign"],
            }
            type_override = {"event_type": "page_view"} if rng.random() < 0.8 else {}
            events.append(
                {**_generate_event(rng, "terminal"), **session_fields, **type_override}
            )
    events += [{**event, "event_id": event["event_id"] + "b"} for event in events[::40]]
    rng.shuffle(events)
    return events


def _generate_event(rng, user_id):
    event_ts = datetime.fromisoformat(f"2021-{rng.choice(BOUNDARY_DATES)}") + timedelta(
        minutes=30 * rng.randrange(-2, 7), microseconds=rng.choice([0, 0, 0, 1])
    )
    return make_event(
        f"{rng.getrandbits(48):x}",
        user_id,
        event_ts if rng.random() < 0.96 else None,
        rng.choice(EVENT_TYPES),
        rng.choice(CHANNELS),
        rng.choice(AMOUNTS),
    ) | {"page_url": rng.choice(PAGES), "referrer": rng.choice(REFERRERS)}


def _generate_ad_spend(rng):
    rows = []
    for _ in range(900):
        spend_date = datetime(2021, 1, 25).date() + timedelta(days=rng.randrange(70))
        cost = rng.choice([*AMOUNTS, "20", "21", "22", "23"])
        rows.append(
            {
                "spend_date": spend_date if rng.random() < 0.97 else None,
                **parse_channel(rng.choice([*CHANNELS, "radio/other/unheard"])),
                "cost": cost and Decimal(cost),
            }
        )
    return rows


def _generate_event_feed(rng, events):
    event_pool = events[:40] + [
        _generate_event(rng, rng.choice([*USERS, "bot", "new"])) for _ in range(50)
    ]
    lines = []
    for line_no in rng.sample(range(1000), 160):
        corrupted_fields = rng.choice(
            [
                {},
                {},
                {"event_id": rng.choice([None, "", "NULL", " "])},
                {"user_id": rng.choice([*USERS, "None"])},
                {"event_ts": rng.choice(TIMESTAMP_STRINGS)},
                {"utm_campaign": rng.choice(NAMES)},
                {"revenue": rng.choice(NUMBER_STRINGS)},
            ]
        )
        received_ts = f"2021-05-{rng.choice(['02', '04', '05', '12'])}"
        lines.append(
            make_feed_line(
                line_no, rng.choice(event_pool), received_ts, **corrupted_fields
            )
        )
    return lines


def _generate_spend_files(rng):
    def generate_csv_row():
        spend_date = rng.choice([*DATE_STRINGS, "2021-03-01", "2021-03-02"])
        cost = rng.choice(NUMBER_STRINGS)
        utm = rng.choice(CHANNELS).replace("/", ",").replace("-", "NULL")
        return f'{spend_date or ""},{utm},"{cost or ""}"' + rng.choice(
            ["\n", "\r\n", "\n\n"]
        )

    contents = SPEND_CONTENTS + [
        SPEND_HEADER + "".join(generate_csv_row() for _ in range(25))
        for _ in DATE_STRINGS
    ]
    return [
        make_spend_file(
            f"spend_{index}.csv", content, f"2021-05-{rng.choice(['02', '05', '12'])}"
        )
        for index, content in enumerate(contents)
    ]


def _export(rng, table):
    categorical_columns = (
        "campaign_channel",
        "advertising_platform",
        "campaign_type",
        "channel_used",
        "gender",
    )
    choices = {
        **dict.fromkeys(categorical_columns, NAMES),
        "customer_id": [*USERS, "NA", " 7", "7,0", '"7"'],
        "conversion_flag": [
            *NUMBER_STRINGS[:8],
            " YES\u00a0",
            "y",
            "True",
            "False",
            "1e0",
            "1d",
        ],
        "spend_date": [*DATE_STRINGS, "03/05/2021", " 05.03.2021T10:30 ", "2021/02/30"],
        "duration": [
            "3 days",
            " 1 DAY ",
            "0 days",
            "0045 days",
            "12345 days",
            "3days",
            "2",
            None,
        ],
    }
    mostly_valid_numbers = NUMBER_STRINGS + [str(number) for number in range(150)]
    columns = SCHEMAS[table].names
    return [
        {name: rng.choice(choices.get(name, mostly_valid_numbers)) for name in columns}
        | {"line_no": line_no}
        for line_no in rng.sample(range(1000), 250)
    ]
