"""Generate a small dataset of edge cases that still conform to the table schemas.

All values, including the deliberately corrupted payloads, are synthetic test data.
"""

import json
import math
from datetime import date, datetime, timedelta
from pathlib import Path
from random import Random

from barsmith import schemas
from tests.support import write_part

INPUT_TABLES = (
    schemas.REGISTRY,
    schemas.INGEST_RUNS,
    schemas.LANDED_RESPONSES,
    schemas.LANDED_FRAMES,
    *schemas.RAW_TABLES,
    *schemas.CORE_TABLES,
)

# Covers case and whitespace variants, and letters whose UTF-16 and code point orders differ.
IDS = ["AAA", "aaa", "AAA ", "", "0005", "5", "BRK.B", "ÉTÉ", "Ｘ", "𝐗", "it's", "ZZZ"]
SYMBOLS = [*IDS, " ", "BRK-B", "a/b%20c+d"]
LOADS = [-3, 0, 1, 2, 5, 9, 2**40]
EDGE_CASE_NUMBERS = [None, None, 0.0, -1.0, math.inf, -math.inf]
EDGE_CASE_CELLS = [
    "",
    "nan",
    "NaN",
    "NAN",
    "N/A",
    "null",
    " 7 ",
    "1e2",
    "+.5",
    "5.",
    "2.5",
    "-2.5",
    "1e999",
    "1e30",
    "inf",
    "1d",
    "0x10",
    "abc",
    " ",
    "1e-400",
]
EDGE_CASE_DATES = [
    "2024-02-30",
    "2024-1-2",
    "2024",
    "",
    "0000-01-01",
    "1500-03-01",
    "2024-01-02 ",
]
FIRST_DAY = date(2022, 11, 1)


def write_empty_tables(folder: Path) -> None:
    for table in INPUT_TABLES:
        write_part(folder, table, [])


def write_edge_case_tables(folder: Path, seed: int = 0) -> None:
    gen = _EdgeCaseGenerator(seed)
    rows_by_table = {
        schemas.REGISTRY: [gen.registry_entry() for _ in range(24)],
        schemas.INGEST_RUNS: gen.runs(),
        schemas.LANDED_RESPONSES: [gen.response(i - 5) for i in range(500)],
        schemas.LANDED_FRAMES: [gen.frame(i * 3) for i in range(300)],
        **{t: [gen.raw_row() for _ in range(400)] * 2 for t in schemas.RAW_FEED_TABLES},
        schemas.RAW_FILERS: [gen.filer() for _ in range(30)],
        schemas.CORE_INSTRUMENTS: [
            gen.instrument(instrument_id) for instrument_id in IDS[2:]
        ],
        schemas.CORE_PRICES: [
            bar for instrument_id in IDS[:-1] for bar in gen.history(instrument_id)
        ],
        schemas.CORE_ACTIONS: [gen.stored_action() for _ in range(250)] * 2,
    }
    for table in INPUT_TABLES:
        write_part(folder, table, rows_by_table[table])


class _EdgeCaseGenerator(Random):
    def mostly(self, default, edge_cases: list, rate: float = 0.1):
        return self.choice(edge_cases) if self.random() < rate else default

    def day(self, span_days: int) -> date:
        return FIRST_DAY + timedelta(days=self.randrange(span_days))

    def cell(self) -> str:
        return self.mostly(f"{self.uniform(1, 99):.2f}", EDGE_CASE_CELLS, 0.06)

    def date_text(self) -> str:
        day = date(2024, 4, 7) - timedelta(
            days=self.choice([-1, 0, 1, 2, 3, 739, 740, 741])
        )
        return self.mostly(day.isoformat(), EDGE_CASE_DATES, 0.05)

    def registry_entry(self) -> dict:
        vendors = ("yahoo", "stooq", "alphavantage")
        return {
            "instrument_id": self.choice(IDS[1:]),
            **{vendor: self.choice([*SYMBOLS, None]) for vendor in vendors},
            "venue": self.choice(["X", "x", "", None]),
            "asset_class": self.choice(["equity", "unknown", None]),
            "home_id": self.choice([*IDS, None, None, None, None]),
        }

    def runs(self) -> list[dict]:
        month_days = [(1, 5), (2, 15), (2, 14), (3, 1), (3, 25), (3, 30)]
        return [
            {"ingest_seq": ingest_seq, "started_at": datetime(2024, *month_day)}
            for ingest_seq, month_day in zip(LOADS[1:], month_days)
        ]

    def landing(self) -> dict:
        offset = timedelta(
            hours=self.choice([0, 0, 0, 36, 72, 150]),
            minutes=self.choice([0, 5, 10, 20]),
            microseconds=self.choice([0, 0, 1]),
        )
        return {
            "vendor_symbol": self.choice([*SYMBOLS[:5], SYMBOLS[-1], "nobody"]),
            "ingest_seq": self.choice(LOADS[:3]),
            "fetched_at": datetime(2024, 4, 7, 2, 50) + offset,
        }

    def response(self, response_id: int) -> dict:
        source = self.choice(["stooq", "alphavantage", "alphavantage", "other"])
        body = self.csv_body() if source == "stooq" else self.json_body()
        return self.landing() | {
            "response_id": response_id,
            "source": source,
            "attempt": self.choice([1, 1, 1, 1, 2, 3]),
            "status_code": self.mostly(200, [None, 500, 206], 0.25),
            "body": self.mostly(body, [None, "", "<p>é</p>", body[:-1], body + "x"]),
        }

    def csv_body(self) -> str:
        header_prefix, row_prefix = self.choice(
            [("", ""), ("", ""), ("Name,", '"a, ""b""",')]
        )
        lines = [
            f"{header_prefix}Date,Open,High,Low,Close,Volume"
            + self.mostly("", [",Close", "s"])
        ]
        for _ in range(self.randrange(4)):
            cells = [
                self.date_text(),
                *(self.cell() for _ in range(self.mostly(5, [2, 6]))),
            ]
            lines += [
                row_prefix
                + ",".join(self.mostly(cell, [f'"{cell}"']) for cell in cells)
            ]
            lines += self.mostly([], [[""], ["  "]])
        return self.choice(["\n", "\r\n"]).join(
            self.mostly([], [["banner"], [""]]) + lines
        )

    def json_body(self) -> str:
        def format_object(pairs) -> str:
            return (
                "{"
                + ", ".join(f"{json.dumps(key)}: {value}" for key, value in pairs)
                + "}"
            )

        def make_bar() -> str:
            keys = [
                "1. open",
                "4. close",
                "6. volume",
                "7. dividend amount",
                "9. other",
            ]
            edge_cases = ["12.75", "null", "true", "[1]"]
            chosen = self.choices(keys, k=3)
            return format_object(
                (key, self.mostly(json.dumps(self.cell()), edge_cases))
                for key in chosen
            )

        def make_series() -> str:
            bars = (
                self.mostly(make_bar(), ["null", "{}"], 0.05)
                for _ in range(self.randrange(4))
            )
            series_json = format_object(
                (self.date_text(), bar_json) for bar_json in bars
            )
            return self.mostly(
                series_json, ["null", "[]", '""', '"none"', '{"2024-01-02": 1}']
            )

        series_keys = ["Time Series (Daily)"] * 2 + [
            "Time Series (Digital Currency Daily)"
        ]
        notices = [
            ("Note", '"wait"'),
            ("Information", "null"),
            ("Error Message", '"no"'),
        ]
        non_notices = [("note", '"x"'), ("Meta Data", '{"Note": "nested"}')]
        pairs = [
            (key, make_series()) for key in self.sample(series_keys, self.randint(0, 3))
        ]
        pairs += [pair for pair in notices + non_notices if self.random() < 0.15]
        return self.mostly(
            format_object(pairs),
            ["[]", "null", "{'Note': 1}", '{"N\\u006fte": 1}'],
            0.05,
        )

    def frame(self, frame_id: int) -> dict:
        feed = self.choice(["prices", "prices", "actions", "other"])
        if feed == "actions":
            labels = ["Date", "Dividends", "Stock Splits"][: self.mostly(3, [2])]
            labels += self.mostly([], [["Date"], ["dividends"], [None]], 0.3)
        else:
            numeric_labels = [
                "Open",
                "('High', 'X')",
                "LOW",
                "close",
                "AdjClose",
                "Volume",
                "adjclose",
            ]
            labels = self.sample(numeric_labels, 3)
            labels += self.mostly([], [["Close"], ["Adj Close"], [None]], 0.3)
            labels += self.sample(
                ["Date", "date", "index", "('Date', '')"], self.randint(0, 2)
            )
        self.shuffle(labels)

        def make_row() -> list | None:
            cells = [
                (
                    self.date_text()
                    + self.choice(["", " 00:00:00+09:00", "T23:00:00-05:00"])
                    if label in ("Date", "date", "index", "('Date', '')")
                    else self.mostly(self.cell(), [None])
                )
                for label in labels
            ]
            return self.mostly(
                cells, [None, cells[1:], [*cells, "1"], [None] * len(cells)], 0.04
            )

        return self.landing() | {
            "frame_id": frame_id,
            "feed": feed,
            "column_labels": self.mostly(labels, [None, []], 0.05),
            "cells": self.mostly(
                [make_row() for _ in range(self.randrange(4))], [None], 0.05
            ),
        }

    def raw_row(self) -> dict:
        day = self.mostly(
            date(2023, 1, 29) + timedelta(days=self.randrange(7)), [None], 0.03
        )
        price_cols = (*schemas.OHLC, "adj_close")
        return {
            "source": self.choice(["yahoo", "stooq", "mislabelled"]),
            "instrument_id": self.mostly(IDS[0], IDS, 0.66),
            "vendor_symbol": self.choice(SYMBOLS[:4]),
            "trade_date": day,
            "action_date": day and day + timedelta(days=self.choice([0, 0, 9])),
            **{
                c: self.mostly(
                    self.choice([10.0, 10.01, 10.5]), EDGE_CASE_NUMBERS, 0.15
                )
                for c in price_cols
            },
            "volume": self.choice([None, -1, 0, 100, 2**62 + 1]),
            "currency": self.choice([None, "USD"]),
            "dividend": self.mostly(0.0, [*EDGE_CASE_NUMBERS, 0.25, 0.25002], 0.4),
            "split_coeff": self.mostly(1.0, [*EDGE_CASE_NUMBERS, 2.0], 0.3),
            "ingest_seq": self.choice(LOADS),
        }

    def filer(self) -> dict:
        return {
            "symbol": self.choice([*SYMBOLS, " brk.b ", None]),
            "cik": self.choice(
                ["12", " 0012 ", "7", "12345678901", "word", "١٢", "", None]
            ),
            "title": self.choice(
                [
                    "Acme Tools Inc",
                    "ACME TOOLS, INC.",
                    "Acme Tool Inc",
                    "Ácme Tools Inc",
                ]
                + [
                    "𝐗𝐘𝐙 Holding Company",
                    "𝐗𝐘𝐙 Holding Company 2",
                    "Straße ½ Werke",
                    "ab",
                    None,
                ]
            ),
        }

    def instrument(self, instrument_id: str) -> dict:
        return {
            "instrument_id": instrument_id,
            "source_primary": self.choice(["manual", None, "alphavantage>stooq>yahoo"]),
            "currency": self.choice(["USD", " usd", "", None, "unknown"]),
        }

    def history(self, instrument_id: str) -> list[dict]:
        day, price, bars = self.day(60), 50.0, []
        for i in range(self.choice([1, 2, 25, 90, 90, 300])):
            day += timedelta(days=self.mostly(1, [2, 3, 6, 30]))
            if not 10 < i < 18:
                price = round(price * math.exp(self.gauss(0, 0.02)), 2)
            prices = {
                "open": price,
                "high": price + 1,
                "low": price - 1,
                "adj_close": price,
            }
            prices["close"] = self.mostly(price, [price * 100, price * 1.2], 0.02)
            bars.append(
                {
                    "instrument_id": instrument_id,
                    "trade_date": day,
                    **{
                        key: self.mostly(value, EDGE_CASE_NUMBERS, 0.04)
                        for key, value in prices.items()
                    },
                    "volume": self.mostly(
                        self.randrange(1000), [None, -1, 0, 2**62 + 1]
                    ),
                    "source_primary": self.choice(["yahoo", "ŝtooq ", None]),
                }
            )
        return bars

    def stored_action(self) -> dict:
        return {
            "instrument_id": self.choice([*IDS, None]),
            "action_date": self.mostly(self.day(self.choice([100, 700])), [None]),
            "action_type": self.choice(["DIV", "SPLIT", "div", None]),
            "cash_amount": self.mostly(0.25, [*EDGE_CASE_NUMBERS, 0.5], 0.5),
            "split_coeff": self.mostly(
                None, [*EDGE_CASE_NUMBERS, 2.0, 0.5, 1.0, 4.0], 0.4
            ),
        }
