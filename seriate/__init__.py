"""Restore event-time order in keyed tables and streams with Apache Spark."""

import sys

from pyspark import cloudpickle

from seriate.forms import Extents, Lists, Pages, Rows
from seriate.functions.lists import first_break, is_sorted
from seriate.operators.audit import AuditError, reconcile
from seriate.operators.sessions import (
    label_sessions,
    number_sessions,
    page_sessions,
    summarize_sessions,
)
from seriate.operators.strategies import (
    flush_on_marker,
    gap_sessions,
    marker_sessions,
    reorder,
)
from seriate.order import EventOrder
from seriate.rules import FlushRule, GapRule, MarkerRule
from seriate.sources.folders import Folder
from seriate.sources.series import generate_series
from seriate.streaming.live import LiveSessions
from seriate.streaming.rows import NumberRows
from seriate.streaming.runner import OrderedStream
from seriate.streaming.sessions import CloseSessions
from seriate.streaming.watermarks import Announced, Trailing

__all__ = [
    "Announced",
    "AuditError",
    "CloseSessions",
    "EventOrder",
    "Extents",
    "FlushRule",
    "Folder",
    "GapRule",
    "Lists",
    "LiveSessions",
    "MarkerRule",
    "NumberRows",
    "OrderedStream",
    "Pages",
    "Rows",
    "Trailing",
    "first_break",
    "flush_on_marker",
    "gap_sessions",
    "generate_series",
    "is_sorted",
    "label_sessions",
    "marker_sessions",
    "number_sessions",
    "page_sessions",
    "reconcile",
    "reorder",
    "summarize_sessions",
]

# Pickle the few functions that run in Python workers by value, so executors don't need
# this package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
