"""Rebuilt versions against a run-by-run replay."""

from __future__ import annotations

import datetime as dt
import json

import pytest
from pyspark.sql import functions as F

from gasworks.functions.text import quote_numbers


def skipped(feed, run, stored):
    """Whether a refresh leaves out a run, given what it has stored."""
    if stored is None or run["latest_period"] != stored["latest_period"]:
        return False
    return {"eia_supply": True, "eia_storage": stored["rows"] >= 500, "eia_lng": stored["rows"] >= 300,
            "gie_agsi": abs(run["rows"] - stored["rows"]) <= 10}[feed]


def test_only_bare_numbers_are_quoted(spark):
    """Digits in strings stay, also after escaped quotes; the last texts are broken on purpose, made up for this test."""
    cases = {'{"a1": 12.50, "b": [-3e+5,"4"]}': '{"a1": "12.50", "b": ["-3e+5","4"]}', r'["x\"1", 2]': r'["x\"1", "2"]', "": "", None: None,
             "--5": '-"-5"', '"open 7': '"open "7"', r'"\\" 8 "9"': r'"\\" "8" "9"', "[true]": "[true]"}
    texts = spark.createDataFrame([(text,) for text in cases], "text string")
    assert {r[0]: r[1] for r in texts.select("text", quote_numbers(F.col("text"))).collect()} == cases
