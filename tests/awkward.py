"""A small market dataset of edge cases for tests. All names, texts and messages are synthetic.

Values are sampled from short lists, so ties and duplicates are common. The data has many nulls,
constant and single-bar histories, trades around midnight and on weekends, and skew to one symbol.
"""

from __future__ import annotations

import json
from datetime import date, timedelta
from random import Random

from tests.builders import at, make_bar

SYMBOLS = ("HOT", "FLT", "TWN", "ĐÊM", "AB1", "ONE", "OLD", "FUT", "WAR", "FND")
FIRST_DAY = date(2022, 1, 28)
DAYS = 345
WORDS = (
    *("gold", "Gold", "giá", "vàng", "vàng", "HOT", "hot_", "ĐÊM", "ab1", "up", "𝐀𝐁𝐂"),
    *("<b>rate</b>", "5%", "$", "😀", "a b", "<", "&amp;", "\n", "—"),
)


class EdgeCaseMarket:
    """Seeded test data generator, with one method per table that produces its rows."""

    def __init__(self, seed: int) -> None:
        self.random = Random(seed)

    def pick(self, *options):
        return self.random.choice(options)

    def mostly(self, default, *alternatives, odds: float = 0.1):
        return self.pick(*alternatives) if self.random.random() < odds else default

    def symbol(self) -> str:
        return self.mostly("HOT", *SYMBOLS, odds=0.6)

    def some_day(self, lookback_days: int = DAYS) -> date:
        return FIRST_DAY + timedelta(DAYS - 1 - self.random.randrange(lookback_days))

    def instant(self):
        start = self.pick("00:00", "06:58", "08:58", "11:28", "12:58", "14:58", "23:57")
        seconds = self.pick(0, 0, 1, 30, 59.999999, 60, 61, 120, 120.5, 179, 240, 600)
        return at(start, self.pick(0, 1, 1, 2, 5)) + timedelta(seconds=seconds)

    def text(self) -> str | None:
        words = self.random.choices(WORDS, k=self.pick(1, 3, 9))
        return self.mostly(
            " ".join(words), None, "", "  ", "gold gold gold gold", odds=0.3
        )

    def listing(self):
        security_types = {
            "FUT": "Future",
            "WAR": "warrant",
            "FND": "FUND",
            "ONE": self.pick(None, ""),
        }
        for listing_id, symbol in enumerate(s for s in SYMBOLS if s != "OLD"):
            yield {
                "symbol": symbol,
                "id": listing_id,
                "organ_name": self.text(),
                "exchange": (
                    "hose" if listing_id < 4 else self.pick("HOSE ", "hnx", "", None)
                ),
                "type": security_types.get(symbol, "Stock"),
                "icb_code": self.pick("01", "02", None),
                "sector": self.pick("Banks", "", None),
                "industry": self.pick("Gold", "unknown", None),
                "com_type": self.pick(
                    "banking", "Banking", "insurance", "securities", None
                ),
                "baskets": self.mostly(
                    ["TOP100", "TOP100", None, "x"], None, [], odds=0.2
                ),
                "listed_shares": self.mostly(2000, 0, None, odds=0.2),
                "foreign_limit_pct": self.pick(49.0, 1.0, None),
                "underlying_symbol": self.pick("HOT", "OLD"),
                "exercise_price": self.mostly(20.0, None),
                "exercise_ratio": self.mostly(2.0, 0.0, None),
                "maturity_date": self.mostly(self.some_day(), None),
                "contract_alias": "F1M" if symbol in ("FUT", "WAR") else None,
                "fund_type": self.pick("STOCK", None),
                "management_fee": self.mostly(1.0, 1.5, None),
            }

    def values(self, close: float, odds: float) -> dict:
        half_range = self.pick(0.0, 0.1, 0.5)
        return {
            "open": self.mostly(close, None, close + 9, odds=odds),
            "high": self.mostly(
                round(close + half_range, 2), None, round(close - 1, 2), odds=odds
            ),
            "low": self.mostly(round(close - half_range, 2), None, odds=odds),
            "close": self.mostly(close, None, 0.0, round(close * 10, 2), odds=odds),
            "volume": self.mostly(
                self.pick(100, 100, 700, 2_000_000), None, 0, -300, odds=odds
            ),
        }

    def bars(self):
        day_ranges = {
            "ONE": range(50, 51),
            "OLD": range(120),
            "FUT": range(300, 340),
            "FND": range(3),
        }
        for symbol in (*SYMBOLS, "MKTINDEX"):
            close = 20.0
            for day_offset in day_ranges.get(symbol, range(DAYS)):
                key = {"symbol": symbol, "time": FIRST_DAY + timedelta(day_offset)}
                if symbol == "FLT":
                    yield make_bar(**key, close=10.05, volume=0)
                elif symbol == "ONE" or self.random.random() < 0.95:
                    if not 200 < day_offset < 240:
                        close = max(
                            round(close + self.pick(-0.4, -0.1, 0, 0.1, 0.4), 2), 1.0
                        )
                    yield key | self.values(
                        close, 0.0 if symbol in ("HOT", "ONE") else 0.02
                    )

    def bar_fetches(self):
        for _ in range(150):
            source = self.pick("KBS", "KBS", "VND", "other", self.mostly("KBS", "VCI"))
            close = self.pick(20.0, 10.1505, 10.15, 10.2) * (
                1000 if source == "VND" else 1
            )
            ohlcv = self.values(close, 0.1)
            yield ohlcv | {
                "symbol": self.mostly(self.symbol(), "NEW", "MKTINDEX"),
                "source": source,
                "time": self.instant() - timedelta(self.pick(0, 3)),
                "close": self.mostly(ohlcv["close"], float("nan")),
            }

    def ticks(self):
        rows = []
        for i in range(900):
            time = self.instant()
            drift = abs((time.day * 24 + time.hour) % 40 - 20)
            row = {
                "id": self.random.randrange(10**6) * 1000 + i,
                "symbol": self.symbol(),
                "time": time,
                "price": self.mostly(self.pick(10.05, 10.1) + drift, None, 0.0, -1.0),
                "volume": self.mostly(self.pick(1, 99, 100), None, 0, 50_000),
                "match_type": self.pick("Buy", "SELL", "buy ", "ATO", None),
            }
            rows += [row] * self.mostly(1, 2, 5)
        return self.random.sample(rows, len(rows))

    def message(self) -> str | None:
        def fuzz(value):
            malformed = (
                "n/a",
                "NaN",
                "",
                str(value),
                True,
                [value],
                {"symbol": "NESTED"},
            )
            return self.mostly(
                value, None, 0, float(value), value + 0.5, *malformed, odds=0.3
            )

        timestamp = self.instant().strftime("%Y-%m-%d %H:%M:%S")
        fields = {
            "timestamp": self.mostly(
                timestamp, "2023-02-30 10:00:00", timestamp[:10], None
            ),
            "symbol": self.mostly(self.symbol(), "F1M", None, odds=0.2),
            "side": self.pick("B", "S", "b"),
            "session_id": "007",
            "market_code": self.pick("10", "02", "2"),
            "change": fuzz(self.pick(-0.5, 0.5)),
            **{name: fuzz(20.5) for name in ("last_price", "ceiling_actual", "price")},
            **{
                name: fuzz(300)
                for name in ("last_volume", "total_volume", "buy_volume")
            },
            **{
                name: fuzz(70)
                for name in ("sell_volume", "volume", "value", "average_price")
            },
            self.pick("unchanged", "price_change", "net_volume", "status"): fuzz(4),
        }
        for level in self.random.sample(range(1, 12), 3):
            fields |= {f"price_{level}": fuzz(20.5), f"volume_{level}": fuzz(level)}
        payload = json.dumps(fields)
        return self.mostly(
            payload, None, payload[:-9], f"[{payload}]", f"{payload} and more"
        )

    def feed_events(self):
        event_types = (
            "stock",
            "stock",
            "stockps",
            "board",
            "boardps",
            "spt",
            "aggregateforeignmarket",
        )
        events = [
            (self.mostly(self.pick(*event_types), "Stock", None), self.message())
            for _ in range(250)
        ]
        for event_type, payload in self.random.choices(events, k=400):
            yield {
                "received_at": self.instant(),
                "event_type": event_type,
                "payload": payload,
            }

    def flows(self):
        for _ in range(400):
            count_cols = ("buy_vol", "sell_vol", "buy_orders", "sell_orders")
            yield {
                "symbol": self.symbol(),
                "flow_type": self.pick(
                    "foreign", "deal", "orders", "proprietary", "Deal"
                ),
                "trading_date": self.some_day(12),
                **{name: self.pick(0, 100, 900, None) for name in count_cols},
                **{
                    name: self.pick(0.0, 0.3, 7.5, None)
                    for name in ("buy_val", "sell_val")
                },
            }

    def statements(self):
        item_ids = (
            "revenue",
            "revenue",
            "net_profit",
            "equity",
            "total_assets",
            "gross_profit",
            None,
        )
        quarters = [
            f"{year}-Q{quarter}" for year in (2021, 2022) for quarter in (1, 2, 3, 4)
        ]
        for symbol in ("HOT", "HOT", "FLT", "TWN", "OLD"):
            for period in (
                *self.random.sample(quarters, 7),
                "2021",
                "2022",
                "2022-Q5",
                "2022\n",
            ):
                for line_no, item_id in enumerate(item_ids):
                    yield {
                        "symbol": symbol,
                        "report": (
                            "income_statement" if line_no < 3 else "balance_sheet"
                        ),
                        "period": period,
                        "line_no": line_no,
                        "levels": self.mostly(1, 2, None),
                        "item": self.pick("Đầu tư", "Đàu  tư!", "—", None),
                        "item_en": self.pick("1. Net (sales)", " ", None),
                        "item_id": item_id,
                        "value": item_id
                        and self.mostly(self.pick(0.5, 1.0, 8.0), 0.0, -4.0, None),
                        "public_date": self.pick(
                            self.some_day(), None, None, None, None
                        ),
                    }

    def series(self):
        for _ in range(300):
            yield {
                "group_name": self.pick("pe", "pb", "nav", "cpi", "PE"),
                "name": self.mostly("FND", "HOT", "rare", odds=0.05),
                "report_time": self.some_day(20) - timedelta(self.pick(0, 365)),
                "value": self.mostly(self.pick(8.0, 10.0, 12.0, 15.0), None, 0.0, -2.0),
            }

    def holdings(self):
        majority_stake = {
            "holder_type": "company",
            "share_own_percent": 90.0,
            "update_at": FIRST_DAY,
        }
        for depth in range(21):
            yield {"holder": f"C{depth + 1}", "symbol": f"C{depth}", **majority_stake}
            yield {
                "holder": f"L{depth + 1 if depth < 20 else 17}",
                "symbol": f"L{depth}",
                **majority_stake,
            }
        for _ in range(200):
            yield {
                "holder": self.pick(
                    *SYMBOLS, "FND", "FND", f"P{self.random.randrange(9)}"
                ),
                "holder_type": self.pick("company", "fund", "fund", "foreign", None),
                "symbol": self.pick(self.symbol(), f"S{self.random.randrange(30)}"),
                "quantity": self.pick(10, 700, None),
                "share_own_percent": self.pick(0.5, 1.0, 5.0, 50.0, 51.0, None),
                "net_asset_percent": self.mostly(self.pick(0.1, 0.2, 0.3), 0.0, None),
                "update_at": self.some_day(2),
            }

    def fills(self):
        for fill_id in self.random.sample(range(400), 400):
            yield {
                "fill_id": fill_id,
                "account_id": self.mostly(1, 2, 3),
                "symbol": self.mostly(self.symbol(), "NEW"),
                "time": self.instant(),
                "side": self.pick("BUY", "buy", "SELL", "Sell", "SELL "),
                "price": self.mostly(self.pick(10.0, 12.5), 0.0),
                "quantity": self.mostly(self.pick(100, 300), -1),
            }

    def articles(self):
        raw_timestamps = (
            *(
                "2023-01-02T10:30:00Z",
                "2023-03-12T02:30:00-08:00",
                " 2023-03-12 02:30:00 ",
            ),
            *(
                "Fri, 02 Jan 2023 10:30:00 GMT",
                "Mon, 02 Jan 2023 10:30:00 +0700",
                "2023-01-02",
            ),
            *(
                "02/01/2023 10:30 GMT+7",
                "31/02/2023 10:30 GMT+7",
                "1678563000",
                "1672655400123",
            ),
            *("15 phút trước", "9999 ngày trước", "10000 giờ trước", "NaT", "", None),
        )
        for _ in range(160):
            text_cols = ("title", "short_description", "content", "author")
            yield {name: self.text() for name in text_cols} | {
                "url": f"https://news.example/{self.pick(0, *[self.random.randrange(70)] * 2)}",
                "publish_time": self.pick(self.instant(), None),
                "publish_text": self.pick(*raw_timestamps),
                "category": self.pick("gold", "banks", None),
                "source": self.pick("first", "02", "a/b=c"),
                "fetched_at": self.instant() - timedelta(self.pick(0, 30)),
            }

    def record_list(self, field: str, records: list[dict], odds: float) -> str | None:
        for record in records:
            key = self.pick(*record)
            if self.random.random() < odds:
                value = record.pop(key)
                malformed = self.pick(None, "7", "2023-02-30", "2023-1-2")
                record |= self.pick(
                    {}, {key: malformed}, {key: value, "Extra": {"a": 1}}
                )
        body = json.dumps({field: records})
        return self.mostly(
            body, None, body[:-4], "[]", f'{{"{field}": 3}}', f'{{"{field}": [3]}}'
        )

    def article_pages(self):
        for body in (None, "", f"<article>{self.text()}", '<script>{"headline": "cut'):
            response = {
                "fetched_at": self.instant(),
                "source": "site",
                "url": "page",
                "body": body,
            }
            yield response | {"status": self.mostly(200, None)}

    def replies(self):
        for i in range(60):
            quotes = [
                {
                    "time": str(self.some_day(80)),
                    **self.values(self.pick(10.0, 10.5, 11), 0),
                }
                for _ in range(self.pick(0, 2, 150))
            ]
            events = [
                {
                    "symbol": self.symbol(),
                    "event_type": self.pick("Dividend", "agm", "split", None),
                    "event_title": self.text(),
                    "public_date": str(self.some_day(9)),
                    "payout_date": self.pick(str(self.some_day()), ""),
                    "value": self.pick(1, 0.5, "0.5", "", True, [1]),
                }
                for _ in range(self.pick(0, 4))
            ]
            bodies = {
                "quotes": self.record_list(
                    "quotes", quotes, self.pick(0, 0, 0.02, 0.5)
                ),
                "calendar": self.record_list("events", events, 0.3),
            }
            for kind, body in bodies.items():
                response = {
                    "kind": kind,
                    "source": "api",
                    "target": f"Q{i % 25}",
                    "body": body,
                }
                yield response | {
                    "fetched_at": self.instant(),
                    "status": self.mostly(200, 500, None),
                }
