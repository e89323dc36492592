"""Small input tables that cover every edge case the inputs are allowed to contain.

All data is synthetic, including the malformed JSON and invalid strings.
"""

import json
import math
from datetime import date, datetime, timedelta
from random import Random

from macroseries.kinds import KINDS

MARKET_IDS = [-7, 0, 1, 2, 3, 4, 5, 6, 7, 2**40]
UNREGISTERED_ID = 999

DATE_TEXTS = [
    *[
        "02/01/2024",
        "2/1/2024",
        "29/02/2024",
        "31/12/2023",
        "1/3/2024",
        "15/03/2024",
        "01/04/2024",
    ],
    *["30/12/2022", "28/12/2023", "01/01/2031", "01/02/2024", "01/01/1999"],
]
BAD_DATE_TEXTS = [
    None,
    "",
    " ",
    "31/02/2024",
    "2024-01-02",
    "02/01/24",
    "02/01/2024\n",
    "0/1/2024",
]
NUMBER_TEXTS = [
    "4.5",
    "4.50",
    " 4.5 ",
    "+45e-1",
    "5.",
    ".5",
    "0",
    "-0.0",
    "-3.25",
    "450",
]
BAD_NUMBER_TEXTS = [
    None,
    "",
    "  ",
    "4,5",
    "NaN",
    "Infinity",
    "1d",
    "0x1p3",
    "1e999",
    "4.5\t",
    "４",
]


def payload(*records: tuple, indent: int | None = None) -> str:
    """Serialise (raw date, raw value) records as a JSON payload."""
    return json.dumps(
        [{"data": day, "valor": value} for day, value in records], indent=indent
    )


def weekdays(start: date, count: int) -> list[date]:
    days = (start + timedelta(offset) for offset in range(2 * count + 7))
    return [day for day in days if day.weekday() < 5][:count]


def month_starts(start: date, count: int) -> list[date]:
    indices = range(
        start.year * 12 + start.month - 1, start.year * 12 + start.month - 1 + count
    )
    return [date(index // 12, index % 12 + 1, 1) for index in indices]


def generate_tables(seed: int = 1) -> dict[str, list[tuple]]:
    rng = Random(seed)
    registry = _registry()
    series_ids = [row[0] for row in registry] + [UNREGISTERED_ID]
    return {
        "markets": _markets(),
        "holidays": _holidays(),
        "series_registry": registry,
        "api_responses": _responses(rng, series_ids),
        "bronze_snapshots": _snapshots(rng, series_ids),
        "observation_feed": _feed(rng, series_ids),
        "fx_ticks": _ticks(rng),
        "silver_fx": _quotes(rng),
        "silver_rate": _rates(rng),
        "silver_inflation": _monthly_series(
            rng, 0.4, 0.3, [-100.0, 0.0, 0.125, 0.135, -0.005]
        ),
        "silver_activity": _monthly_series(
            rng, 100.0, 3.0, [0.0, -98.0, 1000.0, 100.005]
        ),
        "orders": _orders(rng),
    }


def _markets() -> list[tuple]:
    same_name_markets = [
        (market, "Twin ", 1, "north") for market in (-7, 0, 1, 2, 3, 2**40)
    ]
    return [
        *same_name_markets,
        (4, None, None, None),
        (5, "Ünknown", 2, "NORTH"),
        (50, "Empty", 1, "south"),
    ]


def _holidays() -> list[tuple]:
    days = weekdays(date(2022, 12, 1), 330)[::3]
    north_holidays = [
        ("north", day, None) for day in [*days, days[0], date(2023, 1, 7)]
    ]
    return [*north_holidays, ("south", days[1], "Founding day")]


def _registry() -> list[tuple]:
    urls = ["https://source.invalid/a?format=json", "https://source.invalid/b", None]
    pairs = [
        (market, kind.name) for market in [*MARKET_IDS[:-2], 60] for kind in KINDS
    ][:-1]
    return [
        (n, market, kind, f"{kind} %s/é{n}", 1 + n % 3, urls[n % 3], None)
        for n, (market, kind) in enumerate(pairs)
    ]


def _quotes(rng: Random) -> list[tuple]:
    days = weekdays(date(2022, 12, 1), 340)
    common_returns = [rng.gauss(0, 0.011) for _ in days]
    rows = [(7, date(2024, 3, 9), 5.0), *((3, day, 2.5) for day in days[:90])]
    for index, market in enumerate([-7, 0, 1, 2, 4, 5, 6, 2**40]):
        price = 5.0
        for day, common_return in zip(days, common_returns):
            price *= math.exp(common_return + rng.gauss(0, 0.002 * (index + 1)))
            is_bad_quote = market in (2, 5) and rng.random() < 0.03
            if rng.random() > 0.06:
                factor = rng.choice([0.0, -1.0, 10.0]) if is_bad_quote else 1.0
                rows.append((market, day, round(price * factor, 4)))
    return rows


def _rates(rng: Random) -> list[tuple]:
    rows = [(7, date(2026, 6, 1), 0.0), (6, date(2023, 5, 2), -100.0)]
    for market in MARKET_IDS[:7]:
        rate = 0.002
        for day in weekdays(date(2022, 1, 3), 620)[::4]:
            if market != 3 and rng.random() < 0.15:
                rate = round(rate + rng.choice([-0.001, 0.0005, 0.001]), 6)
            if (market, day.month) != (4, 7):
                rows.append((market, day, rate))
    return rows


def _monthly_series(
    rng: Random, mean: float, stddev: float, edge_cases: list[float]
) -> list[tuple]:
    rows = [(7, date(2023, 12, 31), mean), (2**40, date(2023, 1, 1), mean)]
    for market in MARKET_IDS[:8]:
        for month in month_starts(date(2020, 11, 1), 42):
            value = mean if market == 3 else round(rng.gauss(mean, stddev), 3)
            if market in (2, 5) and rng.random() < 0.15:
                value = rng.choice(edge_cases)
            if market not in (4, 5) or rng.random() > 0.1:
                rows.append((market, month, value))
        if market in (0, 4):
            rows += [
                (market, date(2023, 5, day), round(mean + day / 7, 3))
                for day in (15, 31)
            ]
    return rows


def _payloads(rng: Random) -> list[str]:
    def make_dirty_records() -> list[tuple]:
        dates = [*DATE_TEXTS, None, ""]
        values = [*NUMBER_TEXTS, *BAD_NUMBER_TEXTS, 4.5, 7]
        return [
            (rng.choice(dates), rng.choice(values)) for _ in range(rng.randint(1, 14))
        ]

    def make_valid_records() -> list[tuple]:
        months = rng.sample(month_starts(date(2022, 1, 1), 20), 16)
        return [(f"{month:%d/%m/%Y}", f"{rng.uniform(0.1, 2):.3f}") for month in months]

    valid = payload(("02/01/2024", "1.5"))
    return [
        *[payload(*make_dirty_records()) for _ in range(8)],
        *[
            payload(*make_valid_records(), indent=rng.choice([None, 2]))
            for _ in range(16)
        ],
        *[
            "[]",
            " [ ] ",
            "{}",
            '{"error": "refused"}',
            "null",
            "7",
            "",
            "<html></html>",
            "[{}]",
        ],
        *[
            "[1, 2]",
            '[{"data": "02/01/2024", "valor": "1"}, null]',
            valid[:-3],
            valid + " trailing",
        ],
        '{"data": "02/01/2024", "valor": "1"}',
        '[{"valor": 1.25E1, "note": [1, {}], "data": "03\\/01\\/2024"}, {"data": "04/01/2024"}]',
        payload(("02/01/2024", "4,5"), ("03/01/2024", "4,6")),
        payload(("02/01/2024", "4.5"), ("31/02/2024", "4.6")),
    ]


def _snapshots(rng: Random, series_ids: list[int]) -> list[tuple]:
    rows = []
    codes = {series_id: code for series_id, _, _, code, *_ in _registry()}
    for series_id in series_ids:
        for day in rng.sample(range(6, 12), rng.choice([0, 1, 3, 5])):
            modified_at = datetime(2025, 1, rng.choice([9, 10, 12]), 19)
            body = rng.choice(_payloads(rng))
            code = codes.get(series_id, "retired")
            key = f"bronze/{code}/{code}_2025-{'02-30' if day == 8 else f'01-{day:02}'}.json"
            rows.append((key, series_id, date(2025, 1, day), modified_at, body))
    return rows


def _responses(rng: Random, series_ids: list[int]) -> list[tuple]:
    rows = []
    for response_id in range(150):
        run_at = datetime(2025, 1, 10, rng.choice([19, 23]), 59)
        requested_at = run_at + timedelta(minutes=rng.choice([0, 0, 3]))
        status = rng.choice([200, 200, 200, 200, 399, 400, 503, None])
        latency = rng.choice([10, 10, 900, 900, 15000, 15001, None])
        body = rng.choice([None, *_payloads(rng)])
        series_id = rng.choice(series_ids[10:])
        rows.append(
            (response_id, series_id, run_at, requested_at, status, latency, body)
        )
    return rows + rng.choices(rows, k=30)


def _feed(rng: Random, series_ids: list[int]) -> list[tuple]:
    # 02:30 on 2024-03-10 falls in the North American daylight saving time (DST) gap.
    poll_times = [
        datetime(2024, 3, 10, 2, 30) + timedelta(hours=197 * i) for i in range(-8, 6)
    ]
    rows = [
        (
            index - 20,
            rng.choice([series_ids[2], rng.choice(series_ids)]),
            rng.choice(poll_times),
            rng.choice(DATE_TEXTS * 4 + BAD_DATE_TEXTS),
            rng.choice(NUMBER_TEXTS * 4 + BAD_NUMBER_TEXTS),
        )
        for index in range(900)
    ]
    return rows + rng.choices(rows, k=60) + [rows[5]] * 200


def _ticks(rng: Random) -> list[tuple]:
    rows = []
    for tick_id in range(700):
        quoted_at = datetime(2024, 3, 8) + timedelta(minutes=30 * rng.randrange(220))
        price = round(rng.uniform(4.85, 5.15), 4)
        if rng.random() < 0.1:
            price = rng.choice([None, math.nan, math.inf, 0.0, -5.0])
        market = rng.choice([7, 7, 7, 0, 2, 5, 60])
        rows.append(
            (tick_id, market, None if rng.random() < 0.03 else quoted_at, price)
        )
    duplicates = rng.choices(rows, k=50) + rows[:3] * 80
    return [*rows, (700, 61, datetime(2024, 3, 8), 1.0), *duplicates]


def _orders(rng: Random) -> list[tuple]:
    amounts = [100.0, -2.5, 0.0, 12345.67] * 4 + [None, math.nan, math.inf]
    timestamps = [datetime(1969, 1, 1, 23) + timedelta(days=17 * i) for i in range(70)]
    customers = [None, *range(-9, 12)]
    return [
        (n, rng.choice(customers), rng.choice(amounts), rng.choice([None, *timestamps]))
        for n in range(400)
    ]
