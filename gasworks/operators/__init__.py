"""Keyed time-series operators over curated rows.

Every operator takes a DataFrame of observations with ``period`` and
``value`` columns plus the key columns naming a series, and returns a lazy
DataFrame. Offsets and frames count rows, not calendar time, and every
window is partitioned by the series keys, so the work spreads over series.
"""
