"""Batch and streaming event-time window analytics on Spark that never drops late events."""

from tideline.functions.aggregates import Aggregate
from tideline.functions.coded_aggregates import Aggregator
from tideline.functions.coded_windows import CodedWindows
from tideline.functions.windows import CustomWindows, Session, Sliding, Tumbling
from tideline.operators.fixed_windows import aggregate_windows
from tideline.operators.idle_sources import SlowestActive
from tideline.operators.keyed_rules import apply_rules
from tideline.operators.logs import Logs
from tideline.operators.percentiles import percentiles
from tideline.operators.processors import HoldingProcessor, Processor, process
from tideline.operators.sessions import sessionize
from tideline.operators.watermarks import HoldBack, Supplied, interleave
from tideline.plans.percentile_query import PercentileQuery
from tideline.plans.query import WindowedQuery
from tideline.plans.run import ProcessorRun, WindowedRun, run_to_folder
from tideline.plans.settings import JobSettings
from tideline.processors.keyed import Key, KeyedRules
from tideline.runtime.session import build_session
from tideline.sinks.window_table import WindowTable
from tideline.sources.events import to_events
from tideline.sources.synthetic import Disorder, Load
from tideline.streaming.announced import AnnouncedWindows
from tideline.streaming.keyed import KeyedRun
from tideline.streaming.keyed_bulk import BulkKeyedRun
from tideline.streaming.lossless import run_for, start_windowed
from tideline.streaming.multi_source import LogSequencer, SourceWatermarks
from tideline.streaming.native_run import NativeRun
from tideline.streaming.processors import start_processor

__all__ = [
    "Aggregate",
    "Aggregator",
    "AnnouncedWindows",
    "BulkKeyedRun",
    "CodedWindows",
    "CustomWindows",
    "Disorder",
    "HoldBack",
    "HoldingProcessor",
    "JobSettings",
    "Key",
    "KeyedRules",
    "KeyedRun",
    "Load",
    "LogSequencer",
    "Logs",
    "NativeRun",
    "PercentileQuery",
    "Processor",
    "ProcessorRun",
    "Session",
    "Sliding",
    "SlowestActive",
    "SourceWatermarks",
    "Supplied",
    "Tumbling",
    "WindowTable",
    "WindowedQuery",
    "WindowedRun",
    "aggregate_windows",
    "apply_rules",
    "build_session",
    "interleave",
    "percentiles",
    "process",
    "run_for",
    "run_to_folder",
    "sessionize",
    "start_processor",
    "start_windowed",
    "to_events",
]
