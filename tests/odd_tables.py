"""Generate small input tables that cover edge cases.

All names and values are synthetic, and much of the text is intentionally malformed.
"""

import math
import random
from datetime import timedelta
from pathlib import Path

import pyarrow.parquet as pq

from barwright import schemas
from tests.builders import (
    LOADED_AT,
    RUN_AT,
    make_intraday_response,
    make_arrow_table,
    at,
    make_daily_row,
    day,
    make_intraday_row,
    make_constituent_page,
    make_price_records,
)

# The last two tickers sort in opposite orders by code point and by UTF-16 code unit.
RANDOM_WALK_TICKERS = ("ZYQVA", "AAA", "aaa", " AAA", "O'Q", "Ａ", "𝐀")


def _prices(rng: random.Random) -> list[tuple]:
    market_returns = [rng.gauss(0, 0.02) for _ in range(330)]
    records = []
    for ticker in RANDOM_WALK_TICKERS:
        close = 50.0
        for day_index, market_return in enumerate(market_returns, 100):
            open_price = close
            close = round(close * math.exp(market_return + rng.gauss(0, 0.015)), 2)
            values = [
                open_price,
                max(open_price, close) + 0.25,
                min(open_price, close) - 0.25,
                close,
            ]
            values.append(rng.choice([0, 100, 200, 300, 2000]))
            values = [None if rng.random() < 0.01 else value for value in values]
            if rng.random() > 0.02:
                records.append(
                    (
                        ticker,
                        day(day_index),
                        *values,
                        LOADED_AT - timedelta(days=day_index % 5),
                    )
                )
    for record in rng.sample(records, 60):
        records.append(record)
    for offset, record in enumerate(rng.sample(records, 60), 1):
        reloaded_at = record[-1] + timedelta(seconds=rng.choice([-offset, offset]))
        records.append((*record[:5], rng.choice([None, 47.0]), 7, reloaded_at))
    return [
        *records,
        *(("TWIN", *record[1:]) for record in records if record[0] == "AAA"),
        *(
            ("FLAT", day(n), 50.0, 50.0, 50.0, 50.0, 0, LOADED_AT)
            for n in range(150, 430)
        ),
        *make_price_records("ONE", [10.0], 429),
        *make_price_records("", [1.0, 1.005], 428),
        *make_price_records("VOID", [None, None, None], 427),
        *make_price_records("HOLE", [10.0, 11.0, None, 20.0, 22.0, None], 420),
        *make_price_records("ZERO", [10.0, 0.0, 5.0, 6.0, 7.0, 8.0], 393),
        *make_price_records("RUIN", [10.0, -5.0, 4.0], 424),
        *make_price_records("STALE", [10.0, 12.0, 9.0, 12.0, 9.0, 13.0]),
        *make_price_records("AHEAD", [10.0, 10.5], 500),
        ("UPSIDE", day(400), 5.0, 4.0, 6.0, 9.0, -1, LOADED_AT),
    ]


def _make_tickers() -> list[tuple]:
    companies = [
        *(
            (ticker, f"{ticker} Inc.", "Tools", "Saws")
            for ticker in (*RANDOM_WALK_TICKERS[:6], "TWIN", "FLAT")
        ),
        ("AAA", "AAA Inc.", "Tools", "Saws"),
        ("AAA", None, "tools", None),
        ("aaa", "Ångström 商会", "All", "Saws"),
        ("ZERO", None, None, "Nets"),
        ("RUIN", "Ruin", "Wrecks", None),
        ("ONE", "One", "Newcomers", None),
        ("AHEAD", "Ahead", "", ""),
        ("NEW", "New", "Unpriced", None),
        (None, "Nameless", "Tools", "Saws"),
    ]
    return [(*company, "C1", None, LOADED_AT) for company in companies]


def _make_daily_feed(rng: random.Random) -> list[tuple]:
    raw_numbers = [
        None,
        "",
        " ",
        "nan",
        "NAN",
        " 7.5 ",
        "+.5",
        "5.",
        "-300",
        "3.1e6",
        "1E-2",
    ]
    raw_numbers += [
        "4200.75",
        "inf",
        "-nan",
        "n/a",
        "12,5",
        "$9.1",
        "1f",
        "1e999",
        "9" * 24,
    ]
    raw_numbers += ["٣", "7\n", '"a",\nb']
    raw_dates = [
        None,
        "",
        "2025-02-30",
        "10/03/2025",
        "2025-3-9",
        "2025-03-10x",
        " 2025-03-10 ",
    ]
    raw_dates += [
        "2025-03-10T00:00:00+09:00",
        "2025-03-11 \nlater",
        "2020-03-11",
        "2020-03-12",
    ]
    cases = [("NEW", text, {}) for text in raw_dates]
    cases += [
        (ticker, day(433), {}) for ticker in (None, "", "  ", "\t", "UNLISTED", "AHEAD")
    ]
    for column in ("open", "close", "volume", "stock_splits"):
        cases += [
            ("NEW", day(n), {column: text})
            for n, text in enumerate(raw_numbers, len(cases))
        ]
    for _ in range(80):
        fields = {"close": str(rng.randint(40, 60))}
        fields["stock_splits"] = rng.choice(["0.0"] * 8 + ["2.0", " 0.25", "2:1", "-2"])
        cases.append(
            (rng.choice(RANDOM_WALK_TICKERS), day(rng.randint(422, 436)), fields)
        )
    cases.append(("ONE", day(429), {"high": "10.5", "low": "9.5"}))
    return [
        make_daily_row(
            n - 5,
            ticker,
            bar_date,
            received=RUN_AT - timedelta(days=rng.randrange(4)),
            **fields,
        )
        for n, (ticker, bar_date, fields) in enumerate(cases)
    ]


def _make_intraday(rng: random.Random) -> list[tuple]:
    records = []
    for ticker in ("AAA", "FLAT", "UNLISTED"):
        for minute in rng.sample(range(0, 400, 5), 30) + rng.sample(range(420), 8):
            price = rng.choice([50.0, 50.1, 51.0, None, math.nan, math.inf])
            start = at("2025-03-03 21:00") + timedelta(minutes=minute)
            updated_at = LOADED_AT + timedelta(seconds=len(records))
            records.append(
                (ticker, start, *[price] * 4, rng.choice([None, 5]), updated_at)
            )
    return [*records, *records[:9], ("aaa", at("14:30"), *[None] * 5, LOADED_AT)]


def _make_intraday_responses() -> list[tuple]:
    timestamps = [
        "2025-03-10T14:30:00Z",
        "2025-03-10 09:35:00-05:00",
        "2025-03-10T14:35:00+00:00",
    ]
    timestamps += [
        "2025-03-10T14:40:00.25Z",
        "2025-03-05T23:00:00Z",
        "2025-03-05T22:55:00Z",
    ]
    timestamps += [
        "2025-03-12T22:55:00Z",
        "2025-03-12T22:56:00Z",
        "2025-03-12T23:00:00Z",
    ]
    timestamps += [None, "", "NaT", "2025-03-10T14:45:00", "2025-02-30T10:00:00Z"]
    timestamps += [
        "2025-03-10T24:00:00Z",
        "2025-03-10T14:50:60Z",
        " 2025-03-10T14:50:00Z",
    ]
    closes = [(text, float(n)) for n, text in enumerate(timestamps)]
    irregular_columns = [
        ("Volume", None),
        None,
        ("close", None),
        ("Close", None),
        ("Close", None),
    ]
    cells = [[1e30, 1.0, 2.0, 3.0, 4.0], [-7.9, 1.0, 2.0, math.nan], [math.inf], None]
    return [
        make_intraday_response(1, "aaa", RUN_AT, closes),
        make_intraday_response(2, "AAA", at("14:40"), closes[:3]),
        make_intraday_response(3, "AAA", RUN_AT, closes[::-1]),
        make_intraday_response(4, "AAA", RUN_AT, closes),
        make_intraday_response(5, "UNLISTED", RUN_AT, closes),
        make_intraday_response(6, "NEW", RUN_AT, closes, error="rate limited"),
        make_intraday_response(7, "NEW", RUN_AT, []),
        (8, "NEW", RUN_AT, None, None, None),
        (9, "ONE", RUN_AT, None, [(timestamps[0], [1.0])], None),
        (10, "NEW", RUN_AT, irregular_columns, [None, *zip(timestamps, cells)], None),
    ]


def _make_intraday_feed(rng: random.Random) -> list[tuple]:
    records = [
        make_intraday_row(-1, "AAA", "2026-01-01 00:00", received="2025-03-07 14:00"),
        make_intraday_row(
            -2, "AAA", "2024-06-03 15:00", 500.0, received="2025-03-07 14:00"
        ),
        make_intraday_row(-3, "ONE", "10:00", received="11:00"),
        make_intraday_row(-4, "ONE", "10:15", received="10:15"),
        make_intraday_row(-5, "ONE", "10:30:00.000001"),
        make_intraday_row(-6, "ONE", "10:20", received="11:20:00.000001"),
        make_intraday_row(-7, None, "10:00"),
        make_intraday_row(-8, "AAA", None, received="10:00"),
    ]
    for session_start in (at("2025-03-03 23:20"), at("2025-03-07 14:30"), at("13:30")):
        for _ in range(150):
            event_time = session_start + timedelta(seconds=150 * rng.randrange(40))
            received_at = event_time + timedelta(
                minutes=rng.choice([-3, 1, 5, 14, 60, 61, 3000])
            )
            ticker = rng.choice(
                ["ZYQVA"] * 4 + ["AAA", "aaa", "FLAT", "VOID", "ZERO", "X", ""]
            )
            values = rng.choices(
                [30.0, 50.0, 51.5, 90.0, 0.0, None, math.nan, -math.inf], k=4
            )
            volume = rng.choice([None, 0, -5, 10, 200, 300])
            records.append(
                (len(records), ticker, event_time, *values, volume, received_at)
            )
    return records


def _make_constituent_pages() -> list[tuple]:
    malformed_html = """<!-- <table><tr><th>Symbol<tr><td>DRAFT</table> --><TABLE title="a > b">
        <TR><TH>gics-sector<TH> Symbol <TH>Security<TH>security<TH>
        <TR><TD>Saws &amp;&nbsp;Nets<TD><a href='>'>NEW</a><TD>Caf&eacute;\n &#21830;<TD>second
        <TR><TD>Short<TR><TD><TD>ZERO<TD><TD><TD><TD>surplus</TABLE><table><tr><td>noise</table>"""
    downloads = [
        (
            "Main",
            "2024-05-01 12:00",
            200,
            make_constituent_page(("AAA", "Tools", "C1"), ("ZYQVA", "Tools", "C2")),
        ),
        (
            "Main",
            "2024-06-01 00:00",
            200,
            make_constituent_page(("AAA", None, "C3"), ("AAA", "Tools", "C4"), ""),
        ),
        ("Main", "2024-07-01 09:00", 500, make_constituent_page("ERROR")),
        (
            "Main",
            "2024-08-01 09:00",
            200,
            make_constituent_page(("aaa", "Tools", "C4"), ("AAA", None)),
        ),
        (
            "Main",
            "2024-08-01 09:00",
            200,
            make_constituent_page(("AAA", None), ("ZYQVA", "Tools", "C5")),
        ),
        (
            "Main",
            "2025-02-01 09:00",
            200,
            make_constituent_page(("AAA", "tools"), ("ZYQVA", "Tools"), "O'Q"),
        ),
        ("Main", "2025-03-01 09:00", 200, make_constituent_page()),
        (
            "Side",
            "2025-01-15 09:00",
            200,
            make_constituent_page(("AAA", "Other", "C9"), ("TWIN", None, "C5")),
        ),
        ("Third", "2024-09-01 09:00", 200, malformed_html),
        ("Broken", "2024-09-01 09:00", None, None),
        ("Broken", "2024-09-02 09:00", 200, "<p>no table</p>"),
        (
            "Broken",
            "2024-09-03 09:00",
            200,
            make_constituent_page("NOTICE", headers=["Note"])
            + make_constituent_page("HIDDEN"),
        ),
    ]
    return [
        (n, name, at(fetched_at), *rest)
        for n, (name, fetched_at, *rest) in enumerate(downloads)
    ]


def _make_corporate_actions(rng: random.Random) -> list[tuple]:
    actions = [(None, day(200), "split", 2.0), ("AAA", None, "split", 2.0)]
    for ticker in (*RANDOM_WALK_TICKERS, "ONE", "ZERO", "VOID", "NO BARS"):
        for n in rng.sample(range(90, 440), 40) * 2:
            action_type = rng.choice(
                ["dividend"] * 3 + ["split", "Split", "buyback", None]
            )
            amount = rng.choice(
                [0.5, 0.8, 1.25, 2.0, 0.0, -1.0, None, math.nan, math.inf]
            )
            actions.append((ticker, day(n), action_type, amount))
    return [(n, *action, LOADED_AT) for n, action in enumerate(actions)]


def write_input_tables(output_dir: Path, seed: int = 7) -> None:
    """Write each input table to ``output_dir`` as Parquet, with rows in random order."""
    rng = random.Random(seed)
    tables = {
        "prices": _prices(rng),
        "tickers": _make_tickers(),
        "daily_feed": _make_daily_feed(rng),
        "intraday": _make_intraday(rng),
        "intraday_responses": _make_intraday_responses(),
        "intraday_feed": _make_intraday_feed(rng),
        "constituent_pages": _make_constituent_pages(),
        "corporate_actions": _make_corporate_actions(rng),
    }
    for name, records in tables.items():
        rng.shuffle(records)
        pq.write_table(
            make_arrow_table(schemas.INPUT_SCHEMAS[name], records),
            output_dir / f"{name}.parquet",
        )
