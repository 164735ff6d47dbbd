"""Generate a small test warehouse with a high proportion of edge cases.

All data is synthetic, and much of the text is intentionally malformed.
"""

from __future__ import annotations

import random
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq

from tests.support import START, moment
from touchledger.rules import KEYWORD_PARAMS
from touchledger.sources.tables import HIT_COLUMNS

ENGINES = {
    "a.test": "a.test",
    "www.a.test": "a.test",
    "b.test": "b.test",
    "c.test": "c.test",
}

_ORIGINS = [
    *["http://a.test", "https://www.a.test", "http://b.test", "//c.test"] * 3,
    *[
        "HTTP://me:x@B.TEST:80",
        " app://a.\ttest",
        "a.test",
        "http://a.test.",
        "http://[a.test",
    ],
    *[
        "http://other.test",
        "http://[2001:DB8::1]:80",
        "https://shop.test",
        "http://",
        "-",
    ],
]
_QUERIES = [
    *["q=tent", "q=TENT+", "q=kettle", "p=kettle", "q=red+kettle", "q=red+red+red"] * 2,
    *[
        "q=ketle",
        "q=kettles",
        "q=mettle",
        "q=metle",
        "q=tint",
        "q=%C2%A0caf%C3%A9",
        "q=caf%E9",
    ],
    *[
        "q=&q=sofa",
        "q=+&q=x&p=sofa",
        "p=b&%71=sofa",
        "q=100%",
        "q=a%09b",
        "q=a%0Ab",
        "q=a%0D%0Ab",
    ],
    *[
        "q=%22a%22+b",
        "q=%F0%9F%8E%81",
        "q=%EF%BD%9E",
        "Q=x",
        "wd=lamp",
        "x#q=y",
        "=v&q",
        "",
    ],
]
_EVENTS = [
    None,
    "",
    "2",
    "2",
    "2,12",
    "12",
    "11",
    "1",
    "1",
    "1",
    "2, 1",
    "1,1",
    "01",
    "2,12,11,1",
]
_AMOUNTS = [
    "10",
    "10",
    "25.50",
    "0.005",
    "0.0000005",
    "-30",
    "1e2",
    " 7 ",
    "",
    "$5",
    "nan",
    "1e12",
]
_EDGE_CASE_TIMES = [
    None,
    "",
    "n/a",
    "17.5",
    "-5",
    "0",
    "999",
    "1736121600000",
    str(2**63 - 1),
    "9" * 20,
]
_HIT_GAPS = [0, 0, 0, 0, 1, 1, 59, 60, 900, 1800, 1801, 3600, 3601, 30_000]
_DELAYS = [0, 0, 0, 0, 0, 1, 5, 1800, 3600, 3601, -1, 86_400, 900_000]
_PAGES = ["/", "/tent", "/tent?x=1", "/tent#top", "/kettle ", "/basket", "/Basket"]
_PAGES += ["/find?k=Tent+", "/find?k=pan&q=%C3%89", "/find?q=+&k="]


def _random_product_list(rng: random.Random) -> str | None:
    def random_item() -> str:
        category = rng.choice(["Camp", " Home", ""])
        name = rng.choice(["A", "b", "B ", "", "C"])
        complete_item = f"{category};{name};{rng.choice(['1', '2', 'x', ''])};{rng.choice(_AMOUNTS)};"
        return rng.choice([complete_item] * 8 + [" ", "short;item"])

    return ",".join(random_item() for _ in range(rng.choice([0, 1, 1, 2, 4]))) or None


def generate_edge_case_hits(num_hits: int, seed: int = 0) -> list[dict]:
    """Generate hits with duplicates and tied, missing or extreme timestamps; a third share one IP."""
    rng = random.Random(seed)
    ip_addresses = (
        ["10.0.0.1"] * 7
        + [" 10.0.0.1", None, "", "\t"]
        + [f"10.1.0.{n}" for n in range(6)]
    )
    hits: list[dict] = []
    arrival_offset = 0
    for index in range(num_hits):
        arrival_offset += rng.choice(_HIT_GAPS)
        event_time = str(START + arrival_offset - rng.choice(_DELAYS))
        row = {
            "hit_time_gmt": rng.choice(
                [event_time] * 12 + [f" +{event_time} ", rng.choice(_EDGE_CASE_TIMES)]
            ),
            "user_agent": rng.choice(
                [None, "", "A/1", " A/1", "a/1", "B/2", 'C "3"', "D/4"]
            ),
            "ip": rng.choice(ip_addresses + [f"10.2.0.{index // 25}"] * 5),
            "event_list": rng.choice(_EVENTS),
            "geo_region": rng.choice([None, "n", "N ", "S"]),
            "geo_country": rng.choice([None, "XA", "xb"]),
            "pagename": rng.choice([None, "Front", "Tent"]),
            "page_url": rng.choice(
                [None, *(f"https://shop.test{page}" for page in _PAGES)]
            ),
            "product_list": _random_product_list(rng),
            "referrer": rng.choice(
                [None, f"{rng.choice(_ORIGINS)}/s?{rng.choice(_QUERIES)}"]
            ),
        }
        if hits and rng.random() < 0.1:
            row = rng.choice(hits[-20:])
        hits.append(
            row | {"hit_seq": 2**40 + 7 * index, "received_at": moment(arrival_offset)}
        )
    rng.shuffle(hits)
    return hits


def _rule_sets() -> list[dict]:
    hosts = [{"host": host, "domain": domain} for host, domain in ENGINES.items()]
    host_overrides = [
        None,
        {"host": "b.test", "domain": "renamed.test"},
        {"host": "b.test", "domain": None},
        {"host": None, "domain": "nowhere.test"},
        {"host": "other.test", "domain": "other.test"},
    ]
    standard = {
        "rule_set": "standard",
        "engine_hosts": hosts,
        "keyword_params": list(KEYWORD_PARAMS),
        "purchase_event": "1",
        "revenue_index": 3,
    }
    return [
        standard,
        standard
        | {
            "rule_set": "a/b c",
            "engine_hosts": hosts + host_overrides,
            "revenue_index": 2,
        },
        standard
        | {
            "rule_set": "cart",
            "keyword_params": [None, "wd", ""],
            "purchase_event": "12",
        },
        standard | {"rule_set": "no field", "revenue_index": -1},
        standard
        | {
            "rule_set": "",
            "engine_hosts": [],
            "keyword_params": [],
            "purchase_event": "",
        },
    ]


def write_warehouse(
    data_dir: Path, hits: list[dict], engines: dict[str, str] = ENGINES
) -> str:
    """Write the hits, search engine and rule set tables as Parquet and return the directory path."""
    schema = pa.schema(
        [("hit_seq", pa.int64()), ("received_at", pa.timestamp("us"))]
        + [(name, pa.string()) for name in HIT_COLUMNS]
    )
    tables = {
        "hits": pa.Table.from_pylist(hits, schema),
        "search_engines": pa.table(
            {"host": list(engines), "domain": list(engines.values())}
        ),
        "rule_sets": pa.Table.from_pylist(_rule_sets()),
    }
    for name, table in tables.items():
        pq.write_table(table, data_dir / f"{name}.parquet")
    return str(data_dir)
