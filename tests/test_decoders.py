"""Test the decoders on valid and deliberately malformed synthetic payloads."""

import json
from datetime import UTC, date, datetime

from pyspark.sql import functions as F

from barsmith.functions import parsing
from barsmith.functions.labels import NUMBER_LABELS
from barsmith.operators.decode.csv_responses import HEADER, decode_csv_responses
from barsmith.operators.decode.frames import decode_action_frames, decode_price_frames
from barsmith.operators.decode.json_responses import decode_json_responses
from barsmith.operators.decode.payloads import ERROR_DETAIL_COLUMNS
from barsmith.schemas import LANDED_FRAMES, LANDED_RESPONSES, STRING, define_table
from barsmith.sources.landing import frames_from_table
from tests.support import frame, collect_sorted_tuples

DAY = date(2024, 1, 2)
LINE = "2024-01-02,10,12,9,11,100"
BAR = (DAY, 10, 12, 9, 11, 100)


def collect_outcomes(decoded) -> list:
    """Return each payload's rows if accepted, or its status otherwise, ordered by payload ID."""
    payloads = sorted(decoded.collect(), key=lambda payload: payload.payload_id)
    return [
        [tuple(r) for r in p.rows] if p.status == "ok" else p.status for p in payloads
    ]


def parse_cells(spark, parser, texts) -> dict:
    cells = frame(
        spark, define_table("cells", text=STRING), ({"text": text} for text in texts)
    )
    return dict(cells.select("text", parser(F.col("text"))).collect())


def test_parse_decimal_is_strict(spark):
    expected = {" 1.5 ": 1.5, "-.5": -0.5, "5.": 5.0, "+1E2": 100.0}
    expected |= dict.fromkeys(
        ["1d", "0x1p3", "Infinity", "NaN", "1,5", "1.5\n", ".", "1e", "١"]
    )
    assert parse_cells(spark, parsing.parse_decimal, expected) == expected


def test_volumes_round_half_away_from_zero_without_precision_loss(spark):
    expected = {
        "100.5": 101,
        "-100.5": -101,
        "2.5": 3,
        "0.49999999999999999999": 0,
        "1.25e5": 125000,
        "9007199254740993": 2**53 + 1,
        "9223372036854775807.4": 2**63 - 1,
        "1e-999999999": 0,
        "9223372036854775808": None,
        "1e999999999": None,
    }
    assert parse_cells(spark, parsing.round_volume, expected) == expected


def test_json_volumes_truncate_toward_zero(spark):
    expected = {"100.9": 100, "-100.9": -100, "1e3": 1000, "1e19": None, "nan": None}
    assert parse_cells(spark, parsing.truncate_volume, expected) == expected


def test_parse_date_requires_complete_valid_iso_date(spark):
    expected = {"2024-02-29": date(2024, 2, 29)}
    expected |= dict.fromkeys(
        ["2023-02-29", "2024", "2024-1-2", " 2024-01-02", "0000-01-01"]
    )
    assert parse_cells(spark, parsing.parse_date, expected) == expected


def test_decodes_csv_responses(spark):
    cases = [
        (200, f"{HEADER}\n{LINE}", [BAR]),
        (200, f"\r\n{HEADER}\r\n{LINE}\r\n \r\n{LINE}\r\n", [BAR, BAR]),
        (200, f'Name,{HEADER},More\n"a,""b""\nc",{LINE},x', [BAR]),
        (200, f'{HEADER}\n"2024-01-02","10",12,9,11,"100"', [BAR]),
        (200, f"{HEADER},Close\n{LINE},abc", [BAR]),
        (200, f"{HEADER}\n2024-01-02,N/A,,null", [(DAY, None, None, None, None, None)]),
        (200, f"{HEADER}\nNA,10,12,9,11,100.6", [(None, 10, 12, 9, 11, 101)]),
        (200, f"{HEADER}\n\n", "empty"),
        (200, "No data", "bad_header"),
        (200, f"{HEADER.lower()}\n{LINE}", "bad_header"),
        (200, None, "bad_header"),
        (500, f"{HEADER}\n{LINE}", "http_error"),
        (None, None, "http_error"),
        (200, f"Delayed\n{HEADER}\n{LINE}", "malformed"),
        (200, f"{HEADER}\n{LINE}\n{LINE},", "malformed"),
        (200, f"{HEADER}\n{LINE}\n2024-01-03,10,12,9,abc,100", "malformed"),
        (200, f"{HEADER}\n2024-01-02,10,12,9,1e999,100", "malformed"),
        (200, f"{HEADER}\n2024-01-02,10,12,9,11,1e19", "malformed"),
    ]
    rows = (
        {"response_id": i, "status_code": status, "body": body}
        for i, (status, body, _) in enumerate(cases)
    )
    decoded = decode_csv_responses(frame(spark, LANDED_RESPONSES, rows))
    assert collect_outcomes(decoded) == [expected for *_, expected in cases]


def make_series_json(bar: dict, day: str = "2024-01-02", **extra_fields) -> str:
    return json.dumps({"Time Series (Daily)": {day: bar}} | extra_fields)


def close_only_rows(close: float | None) -> list[tuple]:
    return [(DAY, None, None, None, close, None, 0, 0.0, 1.0)]


def test_decodes_json_responses(spark):
    full_bar = {
        "1. open": "10",
        "2. high": 12,
        "3. low": "9",
        "4. close": "11",
        "5. adjusted close": 10.5,
        "6. volume": "100.9",
        "7. dividend amount": "0.25",
        "8. split coefficient": "2",
    }
    throttled_body = '{"Note": "slow down"}'
    error = {"Error Message": "no"}
    cases = [
        ([make_series_json(full_bar)], [(DAY, 10, 12, 9, 11, 10.5, 100, 0.25, 2)]),
        ([make_series_json({"4. close": "12"})], close_only_rows(12)),
        ([make_series_json({"4. close": "NaN"})], close_only_rows(None)),
        (
            [
                '{"Time Series (Daily)": {}, "Time Series (Digital Currency Daily)": '
                '{"2024-01-02": {"4. close": 3}}}'
            ],
            close_only_rows(3),
        ),
        (
            [
                '{"Time Series (Daily)": 1, "Time Series (Daily)": {"2024-01-02": {"4. close": "x"}, '
                '"2024-01-02": {"4. close": "x", "4. close": 4}}}'
            ],
            close_only_rows(4),
        ),
        (
            [
                make_series_json(full_bar, Note="slow"),
                make_series_json({"4. close": 5}),
                make_series_json(full_bar),
            ],
            close_only_rows(5),
        ),
        (
            ['{"Information": null}', make_series_json({"4. close": 6}, **error)],
            close_only_rows(6),
        ),
        (
            [
                make_series_json({"4. close": 7}, meta={"Note": "nested"}),
                make_series_json(full_bar),
            ],
            close_only_rows(7),
        ),
        (
            [
                make_series_json(full_bar, Note="slow", **error),
                make_series_json(full_bar),
            ],
            "vendor_error",
        ),
        ([throttled_body], "throttled"),
        ([throttled_body, throttled_body, make_series_json(full_bar)], "throttled"),
        ([throttled_body, make_series_json({"4. close": "abc"})], "malformed"),
        (["{}"], "empty"),
        ([None], "malformed"),
        (["[]"], "malformed"),
        ([make_series_json(full_bar)[:-1]], "malformed"),
        ([make_series_json(full_bar) + " trailing"], "malformed"),
        ([make_series_json({"4. close": None})], "malformed"),
        ([make_series_json({"6. volume": "nan"})], "malformed"),
        ([make_series_json(full_bar, day="2024-02-30")], "malformed"),
        ([make_series_json(None)], "malformed"),
        ([make_series_json(full_bar) + ",{}] junk"], "malformed"),
        (
            [json.dumps({"Time Series (Daily)": json.dumps({"2024-01-02": full_bar})})],
            "malformed",
        ),
        ([make_series_json(json.dumps(full_bar))], "malformed"),
        (['{"Time Series (Daily)": {"2024-01-01": 5, "2024-01-02": {}}}'], "malformed"),
        (
            ['{"Time Series (Daily)": {"2024-01-02": 5, "2024-01-02": {}}}'],
            close_only_rows(None),
        ),
        ([make_series_json({"4. close": 8}, meta='an "escape"')], close_only_rows(8)),
    ]
    rows = (
        {
            "response_id": 10 * i + attempt_index,
            "vendor_symbol": str(i),
            "ingest_seq": 1,
            "attempt": min(attempt_index + 1, 2),
            "status_code": 500,
            "body": body,
        }
        for i, (bodies, _) in enumerate(cases)
        for attempt_index, body in enumerate(bodies)
    )
    decoded = decode_json_responses(frame(spark, LANDED_RESPONSES, rows))
    assert collect_outcomes(decoded) == [expected for _, expected in cases]


def make_landed_frames(spark, cases):
    fetched_at = datetime(2024, 1, 10, 23, 59)
    rows = (
        {
            "frame_id": i,
            "fetched_at": fetched_at,
            "column_labels": labels,
            "cells": cells,
        }
        for i, (labels, cells, *_) in enumerate(cases)
    )
    return frame(spark, LANDED_FRAMES, rows)


def test_decodes_price_frames(spark):
    def bar_rows(**values) -> list[tuple]:
        return [
            (
                DAY,
                *map(
                    values.get, ("open", "high", "low", "close", "adj_close", "volume")
                ),
            )
        ]

    day = "2024-01-02"
    cases = [
        (
            ["Date", "('Open', 'X')", "('Close', 'X')"],
            [[day, "1", "2"]],
            bar_rows(open=1, close=2),
        ),
        (
            ["OPEN", "date", "AdjClose"],
            [["1", day, "2"]],
            bar_rows(open=1, adj_close=2),
        ),
        (["index", "ADJCLOSE"], [[day, "junk"]], bar_rows()),
        (["index", "Date", "Volume"], [["0", day, "2.5"]], bar_rows(volume=3)),
        (
            ["Datetime", "Close", "Low"],
            [[f"{day}T23:00:00-05:00", "nAn", ""]],
            bar_rows(),
        ),
        (["Date", "Close"], [], "empty"),
        (None, None, "empty"),
        (None, [[day]], "malformed"),
        (["Open", "Close"], [["1", "2"]], "malformed"),
        (["Date", "Close", "close"], [[day, "1", "1"]], "malformed"),
        (["Date", "Close"], [[day, "1"], [day]], "malformed"),
        (["Date", "Close"], [[day, "1"], None], "malformed"),
        (["Date", "Close"], [[None, "1"]], "malformed"),
        (["Date", "Close"], [[day, "1"], ["1999-01-01", "abc"]], "malformed"),
    ]
    decoded = decode_price_frames(make_landed_frames(spark, cases))
    assert collect_outcomes(decoded) == [expected for *_, expected in cases]


def test_supports_custom_column_labels(spark):
    frames = make_landed_frames(spark, [(["Date", "Last"], [["2024-01-02", "5"]])])
    decoded = decode_price_frames(
        frames, number_labels=NUMBER_LABELS | {"close": "Close|Last"}
    )
    assert collect_outcomes(decoded) == [[(DAY, None, None, None, 5, None, None)]]


def test_typed_download_decodes_like_landed_frame(spark):
    tokyo_midnight = datetime(2024, 1, 1, 15, tzinfo=UTC)
    download = spark.createDataFrame(
        [
            (
                7,
                "A.T",
                1,
                datetime(2024, 1, 5),
                tokyo_midnight,
                0.1 + 0.2,
                float("nan"),
                2**53 + 1,
            )
        ],
        "frame_id long, vendor_symbol string, ingest_seq long, fetched_at timestamp_ntz, "
        "Date timestamp, `('Open', 'A.T')` double, Close double, Volume long",
    )
    decoded = decode_price_frames(frames_from_table(download, "prices", "Asia/Tokyo"))
    assert collect_outcomes(decoded) == [
        [(DAY, 0.1 + 0.2, None, None, None, None, 2**53 + 1)]
    ]


def test_lookback_spans_365_days_per_year_plus_ten_and_excludes_fetch_date(spark):
    days = [
        "2021-12-30",
        "2021-12-31",
        "2022-12-30",
        "2022-12-31",
        "2024-01-09",
        "2024-01-10",
    ]
    frames = make_landed_frames(spark, [(["Date"], [[day] for day in days])])
    for years, expected in {2: days[1:5], 1: days[3:5]}.items():
        [rows] = collect_outcomes(decode_price_frames(frames, years))
        assert [row[0].isoformat() for row in rows] == expected


def test_decodes_action_frames(spark):
    labels = ["Date", "Dividends", "Stock Splits"]
    cases = [
        (labels, [["2024-01-02 00:00:00+09:00", "0", "0.0"]], [(DAY, 0, 0)]),
        (
            [*labels[::-1], "Capital Gains"],
            [["2", "NaN", "2024-01-02", "x"]],
            [(DAY, None, 2)],
        ),
        (labels, [["1970-01-02", "1", None]], [(date(1970, 1, 2), 1, None)]),
        (labels[:2], [["2024-01-02", "1"]], "malformed"),
        (["date", *labels[1:]], [["2024-01-02", "1", "0"]], "malformed"),
        ([*labels, "Date"], [["2024-01-02", "1", "0", "2024-01-02"]], "malformed"),
        (labels, [["2024-01-02", "1 USD", "0"]], "malformed"),
    ]
    decoded = decode_action_frames(make_landed_frames(spark, cases))
    assert collect_outcomes(decoded) == [expected for *_, expected in cases]


def collect_explanations(decoded) -> list[tuple]:
    return [
        row[1:]
        for row in collect_sorted_tuples(decoded, "payload_id", *ERROR_DETAIL_COLUMNS)
    ]


def test_json_errors_report_vendor_message_or_first_invalid_string(spark):
    cases = {
        '{"Error Message": " no \\"X\\" "}': (
            ' no "X" ',
            None,
            "the vendor reports an error",
        ),
        '{"Error Message": 5}': (None, None, "the vendor reports an error"),
        '{"Note": "slow", "Information": "i"}': ("slow", None, "no retry has landed"),
        '{"Note": ["x"], "Information": "i"}': ("i", None, "no retry has landed"),
        make_series_json({"4. close": " x", "1. open": "y"}): (
            None,
            " x",
            "row 1: cannot read 4. close",
        ),
        make_series_json({"4. close": True, "1. open": "y"}): (
            None,
            None,
            "row 1: cannot read 4. close",
        ),
        make_series_json({"1. open": "y"}, day="soon"): (
            None,
            "soon",
            "row 1: cannot read the date",
        ),
        make_series_json(5, day="soon"): (
            None,
            None,
            "the series does not map dates to objects",
        ),
        make_series_json({}): (None, None, None),
    }
    rows = (
        {"response_id": i, "attempt": 1, "body": body} for i, body in enumerate(cases)
    )
    assert collect_explanations(
        decode_json_responses(frame(spark, LANDED_RESPONSES, rows))
    ) == [*cases.values()]


def test_tabular_errors_report_first_invalid_cell_verbatim(spark):
    cases = {
        (503, ""): (None, None, "HTTP status 503"),
        (200, f'{LINE}\n2024-01-03,1,"a ""b""",x'): (
            None,
            'a "b"',
            "row 2: cannot read High",
        ),
        (200, f"x\n{LINE},1"): (None, None, "row 2 has more cells than the header"),
    }
    rows = (
        {"response_id": i, "status_code": status, "body": f"{HEADER}\n{lines}"}
        for i, (status, lines) in enumerate(cases)
    )
    assert collect_explanations(
        decode_csv_responses(frame(spark, LANDED_RESPONSES, rows))
    ) == [*cases.values()]
    frames = [(["Close", "Date"], [["x", "y"]]), (["Date", "Close"], [[None, "x"]])]
    assert collect_explanations(
        decode_price_frames(make_landed_frames(spark, frames))
    ) == [
        (None, "x", "row 1: cannot read Close"),
        (None, None, "row 1: cannot read Date"),
    ]
