"""Small input tables covering edge cases that break jobs. All names, filings and model replies are synthetic."""

import datetime
import itertools
import json
import math
import random
from pathlib import Path

import numpy as np
import pyarrow as pa
from pyarrow import parquet
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from tailmark.conventions import FIVE_FACTORS
from tailmark.sources.tables import SCHEMAS

INVALID_NUMBERS = [None, math.nan, math.inf, -math.inf]
EDGE_CASE_STRINGS = [
    "",
    " padded ",
    'say "hi", twice',
    "a/b%20c=d",
    "two\nlines",
    "back\\slash\\",
    "株式会社 é",
    "#1|x",
    "NA",
    "😀",
]
STOCKS = [
    *(f"S{i:02d}" for i in range(14)),
    "BRK.B",
    "brk.b",
    "date",
    "NA",
    "A$P ",
    'Q,"1"',
    "Ü-`x`",
]
UNPRICED_TICKERS = ["GONE", "s00", "", "two\nlines"]
FILERS = ["17", "0042", "42", "a/b c%", "é=1", "", *(str(900 + i) for i in range(8))]
QUARTERS = ["2025Q1", "2025Q2", "2025Q3"]
DATES = np.busday_offset("2024-08-01", np.arange(310)).tolist()


def _maybe_invalid_number(
    draw: random.Random, value: float, probability: float = 0.05
) -> float | None:
    return draw.choice(INVALID_NUMBERS) if draw.random() < probability else value


def _make_timestamp(date: datetime.date, hours: float) -> datetime.datetime:
    return datetime.datetime.combine(date, datetime.time()) + datetime.timedelta(
        hours=hours
    )


def _add_duplicates(draw: random.Random, rows: list) -> list:
    """Duplicate a sample of rows, and add skew by repeating the first row to about a third of the table."""
    return rows + draw.sample(rows, len(rows) // 10) + [rows[0]] * (len(rows) // 2)


def _add_row_ids(rows: list) -> list:
    return [(1000 * index, *row) for index, row in enumerate(rows, start=-3)]


def _holdings(draw: random.Random) -> list:
    def make_holding(
        qtr: str, cik: str, ticker: str | None, value: float | None
    ) -> tuple:
        shares = draw.choice(
            [0, -40, 12.5, *(draw.randrange(1, 9000) for _ in range(12))]
        )
        if cik == "903":
            return (
                qtr,
                cik,
                ticker,
                None,
                value,
                None,
                *(
                    _maybe_invalid_number(draw, x, 0.2)
                    for x in (shares, draw.uniform(5, 90), 0.1)
                ),
            )
        share_payloads = [f"{{'sshPrnamt': {shares}, 'sshPrnamtType': None}}"] * 12 + [
            f'{{"sshPrnamtType":"SH","sshPrnamt" :  {shares} }}',
            "{'sshPrnamt': None, 'inner': {'sshPrnamt': 7}}",
            "{'sshPrnamt': 1e3}",
            "{'sshPrnamt': 12",
            None,
        ]
        return (
            qtr,
            cik,
            ticker,
            draw.choice(EDGE_CASE_STRINGS),
            value,
            draw.choice(share_payloads),
            1.0,
            2.0,
            3.0,
        )

    rows = [
        make_holding(
            qtr,
            cik,
            draw.choice([*STOCKS, *UNPRICED_TICKERS, None]),
            _maybe_invalid_number(draw, float(draw.randrange(-90_000, 900_000))),
        )
        for cik, qtr in itertools.product(FILERS, QUARTERS)
        if cik == "17" or draw.random() < 0.8
        for _ in range(90 if cik == "17" else draw.randrange(2, 25))
    ]
    edge_cases = {
        "no tickers": [(None, 5.0)],
        "unpriced": [("GONE", 5.0), ("s00", -5.0), (None, 3.0)],
        "zero total": [("S01", 700.0), ("S02", -700.0)],
        "no values": [("S01", None), ("S03", math.nan)],
        "one short": [("S04", -10.0), (None, 30.0)],
    }
    return _add_row_ids(
        rows
        + [
            make_holding("2025Q3", cik, *position)
            for cik, positions in edge_cases.items()
            for position in positions
        ]
    )


def _daily_bars(draw: random.Random) -> list:
    market_returns = [
        draw.gauss(0, 0.02 if t % 100 > 70 else 0.006) for t in range(len(DATES))
    ]
    rows, corrections = [], []
    for ticker in ["^MKT", *STOCKS]:
        price = draw.uniform(10, 200)
        beta = draw.uniform(-0.5, 2)
        residual_std = draw.uniform(0.003, 0.03)
        for t, date in enumerate(DATES):
            price *= {"^MKT": 1 + market_returns[t], "S13": 1}.get(
                ticker, math.exp(beta * market_returns[t] + draw.gauss(0, residual_std))
            )
            is_outage = t in (1, 90, 91, 200) and draw.random() < 0.6
            if not (
                is_outage
                and draw.random() < 0.3
                or ticker == "S05"
                and t < 4
                or ticker == "S06"
                and t > 307
            ):
                close = (
                    draw.choice([*INVALID_NUMBERS, 0.0, -3.0]) if is_outage else price
                )
                rows.append(
                    (
                        ticker,
                        date,
                        close,
                        100,
                        _make_timestamp(date, 900 if draw.random() < 0.001 else 22),
                    )
                )
            if (ticker, t) in (("S07", 279), ("S08", 150), ("S09", 309)):
                corrections.append(
                    (
                        ticker,
                        date,
                        1.1 * price if t == 150 else None,
                        None,
                        _make_timestamp(DATES[-1], 23),
                    )
                )
    return _add_row_ids(rows[5:6] * 3000 + rows + corrections)


def _filings(draw: random.Random) -> list:
    def make_holding() -> tuple | None:
        shares = draw.choice(
            [None, (None, "SH"), (0, None), *[(draw.randrange(1, 900), "SH")] * 6]
        )
        security = (
            draw.choice([*STOCKS[-9:], *UNPRICED_TICKERS, None]),
            "Issuer",
            draw.choice(EDGE_CASE_STRINGS),
        )
        return (
            None
            if draw.random() < 0.03
            else (
                *security,
                _maybe_invalid_number(draw, float(draw.randrange(1, 9000)), 0.1),
                shares,
            )
        )

    boundary_timestamps = [
        "2025-06-30T23:59:59.999999",
        "2025-07-01",
        "2025-11-30T23:59:59.999999",
        "2025-12-01",
    ]
    timestamps = [
        *boundary_timestamps,
        "2025-08-14T10:00:00.000001",
        "2025-08-14T10:00:00.000002",
        *["2025-09-02", "2025-10-20"] * 2,
    ]
    periods = [
        None,
        "",
        "2025-06-30",
        "20250930",
        " 2024-02-29 ",
        "2025-02-29",
        "2025-0630",
        "00000101",
        "00010101",
    ]
    periods += [
        "1582-10-10",
        "2025-06-30\n",
        "\t20250630",
        "２０２５０６３０",
        "2025-6-30",
        "99991231",
        "2025-13-01",
    ]
    rows = []
    for _ in range(190):
        holdings = draw.choice(
            [
                None,
                [],
                [(None, None, None, 4.0, None)],
                *[[make_holding() for _ in range(9)]] * 7,
            ]
        )
        names = [draw.choice([None, *EDGE_CASE_STRINGS]) for _ in range(3)]
        form_type = draw.choice(
            ["13F-HR"] * 8 + ["13F-HR/A", "13F-NT", "13f-hr", "10-K"]
        )
        filed_at = datetime.datetime.fromisoformat(draw.choice(timestamps))
        rows.append(
            (
                draw.choice([*FILERS, None, "new"]),
                *names,
                form_type,
                filed_at,
                draw.choice(periods),
                *names,
                holdings,
            )
        )
    return _add_duplicates(draw, _add_row_ids(rows))


def _factor_returns(draw: random.Random) -> list:
    series_lengths = {-5: len(DATES), 1: 200, 2: 150, 3: 29, 4: 1, 5: 2, 6: 120, 7: 3}
    rows = []
    for series_id, length in series_lengths.items():
        for t, date in enumerate(DATES[:length] if series_id != 1 else DATES[-length:]):
            returns = [
                _maybe_invalid_number(
                    draw, round(draw.gauss(0, 2 if t % 60 > 40 else 0.5), 2), 0.005
                )
                for _ in FIVE_FACTORS
            ]
            overrides = {2: [*returns[:4], 0.1], 6: [0.7] * 5, 7: [None, *returns[1:]]}
            rows.append(
                (
                    series_id,
                    date,
                    *overrides.get(series_id, returns),
                    _maybe_invalid_number(draw, 0.01, 0.01),
                )
            )
    rows.append((6, DATES[-1], 900.0, -400.0, 0.5, 1.5, 0.0))
    return _add_duplicates(draw, rows)


def _trades(draw: random.Random) -> list:
    rows = [
        (
            "17",
            "S01",
            5.0,
            20.0,
            _make_timestamp(DATES[-9], 15),
            _make_timestamp(DATES[-9], 16),
        )
    ]
    for _ in range(150):
        traded_at = _make_timestamp(
            draw.choice(DATES[-20::4]), draw.choice([0, 15, 23.9])
        )
        cik = draw.choice([*FILERS[:9], "new", "zero total", "no values"])
        ticker = draw.choice([*STOCKS[::3], "GONE", None])
        shares = _maybe_invalid_number(draw, float(draw.randrange(-5, 6) * 100))
        price = _maybe_invalid_number(draw, draw.uniform(5, 90))
        rows.append(
            (
                cik,
                ticker,
                shares,
                price,
                traded_at,
                traded_at + datetime.timedelta(draw.choice([0, 4])),
            )
        )
    rows.append(
        (
            "one short",
            "S04",
            -2.0,
            10.0,
            _make_timestamp(DATES[-1], 15),
            _make_timestamp(DATES[-1], 16),
        )
    )
    return _add_duplicates(draw, _add_row_ids(rows))


def _model_replies(draw: random.Random) -> list:
    def fuzz_list(make_item) -> object:
        items = [
            draw.choice([make_item()] * 9 + [None, "text", 3, []])
            for _ in range(draw.randrange(6))
        ]
        return draw.choice([items] * 9 + [None, "[]", {"a": 1}])

    def fuzz_number() -> object:
        return draw.choice([draw.uniform(-50, 50), 7, 1e21, "7", None, True])

    def fuzz_string(*choices: str) -> object:
        return draw.choice([*choices * 3, None, 5, {"a": "b"}])

    def make_scenario() -> dict:
        assets = fuzz_list(
            lambda: {"asset": fuzz_string(*STOCKS), "impact": fuzz_number()}
        )
        return {
            "name": fuzz_string(*EDGE_CASE_STRINGS, "{brace}"),
            "projectedValue": fuzz_number(),
            "affectedAssets": assets,
        }

    payload_factories = {
        "trades": lambda: {
            "trades": fuzz_list(
                lambda: {
                    "ticker": fuzz_string(*STOCKS),
                    "trade": fuzz_string("sell", "sell", "SELL", "buy"),
                }
            )
        },
        "stress": lambda: {"scenarios": fuzz_list(make_scenario), "Scenarios": []},
        "risk_analysis": lambda: {
            "riskDrivers": fuzz_list(
                lambda: {
                    "asset": fuzz_string(*STOCKS),
                    "contribution": fuzz_number(),
                    "concern": fuzz_string("High"),
                }
            ),
            "recommendations": fuzz_list(
                lambda: {
                    "priority": fuzz_string("Critical", "High", "high"),
                    "action": fuzz_string(*EDGE_CASE_STRINGS),
                }
            ),
        },
    }
    reply_templates = [
        "%s",
        "```json\n%s\n```",
        "See: %s.",
        "```\r\n%s\t",
        "``` ``` ```json%s```",
    ] * 4
    reply_templates += [
        "%s {x}",
        "```JSON\n%s```",
        "```json\n[%s]```",
        "```json %s}```",
        "%.20s",
        "%.0s",
        "}%.0s{",
        "```json```%s",
    ]
    rows = []
    for kind in [*payload_factories] * 40:
        text = draw.choice(reply_templates) % json.dumps(
            payload_factories[kind](), ensure_ascii=draw.random() < 0.5
        )
        rows.append(
            (
                draw.choice([*FILERS, None, "new", "no values"]),
                kind,
                _make_timestamp(DATES[-1], 9),
                text,
            )
        )
    rows += [
        (None, "regime", _make_timestamp(DATES[-1], 9), text)
        for text in (None, '{"a": 1,}', "{'a': 1}", '{"a": NaN}', "{}")
    ]
    return _add_duplicates(draw, _add_row_ids(rows))


def _generate_small_tables(draw: random.Random) -> dict[str, list]:
    def make_listing(symbol: str | None) -> tuple:
        symbol_fields = draw.choice(
            [("main", symbol, "X"), ("other", "X", symbol), ("third", symbol, None)]
        )
        return (
            *symbol_fields,
            draw.choice([None, *EDGE_CASE_STRINGS]),
            None,
            *(draw.choice(["N"] * 4 + ["Y", "n", None]) for _ in "ab"),
        )

    def make_shock(scenario: str) -> tuple:
        return (
            scenario,
            "Low",
            draw.choice([*STOCKS, None]),
            _maybe_invalid_number(
                draw, draw.choice([0.0, -100.0, draw.uniform(-40, 20)]), 0.15
            ),
        )

    portfolio_names = [
        None,
        *EDGE_CASE_STRINGS,
        "Long " * 70,
        "Shared & Co",
        "Shared & Co",
        "__HIVE_DEFAULT_PARTITION__",
        "007",
    ]
    covariance = np.cov(
        [[draw.gauss(0, 0.1) for _ in range(9)] for _ in FIVE_FACTORS]
    ).tolist()
    return {
        "portfolios": [
            (cik, draw.choice(portfolio_names))
            for cik in [*FILERS[:-1] * 2, None, "00017", "no tickers", "idle"]
        ],
        "listings": _add_row_ids(
            [
                make_listing(symbol)
                for symbol in [*STOCKS[2:] * 2, *EDGE_CASE_STRINGS, None]
            ]
            + [("main", *[None] * 6)]
        ),
        "market_caps": [
            (
                ticker,
                _maybe_invalid_number(
                    draw, draw.choice([0.0, *[draw.uniform(1e8, 1e11)] * 5]), 0.2
                ),
            )
            for ticker in STOCKS[1:] * 2
        ],
        "factor_loadings": [
            (
                ticker,
                *(_maybe_invalid_number(draw, draw.gauss(0.3, 0.6)) for _ in range(7)),
            )
            for ticker in STOCKS[1:] + UNPRICED_TICKERS
        ],
        "factor_cov": [
            *((name, *row) for name, row in zip(FIVE_FACTORS.values(), covariance)),
            ("MOM", *covariance[0]),
        ],
        "shocks": _add_row_ids(
            [make_shock(name) for name in ["Crash", "crash", "Détente, 2"] * 20]
            + [("Quiet", None, None, 5.0)]
        ),
    }


def write_rows(data_dir: Path, table_name: str, rows: list) -> None:
    """Write rows as a Parquet input table. Values must follow the column order of the table's schema."""
    extra_columns = (
        ", alpha double, residual_std_err double"
        if table_name == "factor_loadings"
        else ""
    )
    schema = to_arrow_schema(StructType.fromDDL(SCHEMAS[table_name] + extra_columns))
    table = pa.Table.from_pylist([dict(zip(schema.names, row)) for row in rows], schema)
    parquet.write_table(table, data_dir / f"{table_name}.parquet")


def write_edge_case_tables(data_dir: Path, seed: int = 1) -> None:
    draw = random.Random(seed)
    generators = (
        _holdings,
        _daily_bars,
        _filings,
        _factor_returns,
        _trades,
        _model_replies,
    )
    tables = {
        generator.__name__.lstrip("_"): generator(draw) for generator in generators
    } | _generate_small_tables(draw)
    for table_name, rows in tables.items():
        write_rows(data_dir, table_name, draw.sample(rows, len(rows)))
