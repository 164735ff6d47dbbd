"""Configuration for search and purchase detection and for report formatting."""

from __future__ import annotations

from collections.abc import Mapping
from dataclasses import dataclass, field

from pyspark.sql import DataFrame

# Maps the referrer hosts of public search engines to the canonical domains used in reports.
PUBLIC_ENGINES = {
    "google.com": "google.com",
    "www.google.com": "google.com",
    "google.co.uk": "google.com",
    "www.google.co.uk": "google.com",
    "bing.com": "bing.com",
    "www.bing.com": "bing.com",
    "msn.com": "bing.com",
    "search.msn.com": "bing.com",
    "yahoo.com": "yahoo.com",
    "www.yahoo.com": "yahoo.com",
    "search.yahoo.com": "yahoo.com",
    "uk.search.yahoo.com": "yahoo.com",
    "duckduckgo.com": "duckduckgo.com",
    "www.duckduckgo.com": "duckduckgo.com",
    "ask.com": "ask.com",
    "www.ask.com": "ask.com",
}

# URL query parameters that may hold the search keyword, highest priority first.
KEYWORD_PARAMS = ("q", "p", "query", "qs", "text", "searchTerm", "keyword")

# Codes in a hit's event list.
PURCHASE_EVENT = "1"
PRODUCT_VIEW_EVENT = "2"
CHECKOUT_EVENT = "11"
CART_EVENT = "12"

# Map literal lookups are linear scans, so a join is cheaper for engine lists above this size.
MAX_INLINE_ENGINES = 256


@dataclass(frozen=True)
class Rules:
    """Rules for identifying searches and purchases in a hit log.

    Attributes:
        engines: lookup from lower-case referrer host to engine name, either a mapping or a
            DataFrame with the columns ``host`` (unique) and ``domain``.
        keyword_params: URL query parameters that may hold the keyword, highest priority first.
        purchase_event: the event code that marks a purchase.
        revenue_index: zero-based index of the revenue field in a product item.
    """

    engines: Mapping[str, str] | DataFrame = field(default_factory=PUBLIC_ENGINES.copy)
    keyword_params: tuple[str, ...] = KEYWORD_PARAMS
    purchase_event: str = PURCHASE_EVENT
    revenue_index: int = 3

    def __post_init__(self) -> None:
        if isinstance(self.keyword_params, str):
            raise ValueError("keyword_params must be a list of names")
        if not isinstance(self.purchase_event, str):
            raise ValueError('purchase_event must be text, such as "1"')

    @classmethod
    def from_engine_table(cls, engines: DataFrame, **settings) -> Rules:
        """Build rules from an engine lookup table, inlined if small and joined otherwise."""
        engines = engines.select("host", "domain")
        head = engines.take(MAX_INLINE_ENGINES + 1)
        return cls(
            dict(head) if len(head) <= MAX_INLINE_ENGINES else engines, **settings
        )


@dataclass(frozen=True)
class ReportFormat:
    """The layout and file name suffix of a published report."""

    delimiter: str = "\t"
    header: tuple[str, str, str] = ("Search Engine Domain", "Search Keyword", "Revenue")
    suffix: str = "_SearchKeywordPerformance.tab"
    line_end: str = "\n"

    def __post_init__(self) -> None:
        if len(self.delimiter) != 1 or self.delimiter in '"\r\n':
            raise ValueError(
                "The delimiter must be one character, not a quote or line break"
            )
        if len(self.header) != 3:
            raise ValueError(
                "The header needs three headings: engine, keyword and revenue"
            )
        if self.line_end not in ("\n", "\r\n"):
            raise ValueError("Lines must end in LF or CRLF")
        if not self.suffix or "/" in self.suffix:
            raise ValueError("The name suffix cannot be empty or contain '/'")


DEFAULT_RULES = Rules()
DEFAULT_FORMAT = ReportFormat()
