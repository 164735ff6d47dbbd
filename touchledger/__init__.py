"""Search-keyword revenue attribution for web hit logs, on Apache Spark."""

from touchledger.operators.attribution import (
    ARRIVAL_ORDER,
    TIME_ORDER,
    attributed_purchases,
)
from touchledger.operators.report import keyword_performance
from touchledger.rules import ReportFormat, Rules

__all__ = [
    "ARRIVAL_ORDER",
    "TIME_ORDER",
    "ReportFormat",
    "Rules",
    "attributed_purchases",
    "keyword_performance",
]
