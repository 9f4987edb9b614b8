"""Physical plan checks and the feed fetcher's retry rules."""

import json
import tracemalloc

import pytest

from conftest import tables_dir
from eventlake.plans import gold, lake


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_silver_parses_each_line_once_and_limits_before_the_shuffle(spark):
    plan = _plan(lake.silver_from_payloads(spark, tables_dir()))
    assert plan.count("from_json(StructField(id") <= 1
    assert "WindowGroupLimit" in plan
    assert "BatchEvalPython" not in plan and "ArrowEvalPython" not in plan


def test_geocoding_joins_on_equal_keys(spark):
    plan = _plan(gold.event_country_codes(spark, tables_dir()))
    assert "FlatMapCoGroupsInPandas" in plan
    assert "BatchEvalPython" not in plan and "NestedLoop" not in plan and "Cartesian" not in plan


def test_run_read_lists_only_the_run(spark):
    plan = _plan(lake.read_layer(spark, "/nonexistent-root-is-not-listed", "silver", []))
    assert "LocalTableScan" in plan or "Scan" in plan


class FakeFeed:
    """Made-up responses for the test, served in order."""

    def __init__(self, responses):
        self.responses = list(responses)
        self.urls = []

    def __call__(self, url, timeout):
        self.urls.append(url)
        return self.responses.pop(0)
