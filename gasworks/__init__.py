"""gasworks: natural-gas market analytics as Spark DataFrame jobs.

The library lands raw feed responses (storage, supply, LNG exports, EU storage
and rig counts), curates them into one long time-series table, and derives
seasonal envelopes, year-over-year comparisons, days of cover, momentum,
shares, freshness, events and deduplicated alerts for many series at once.

Layout:
    functions/  column expressions and lookup constants shared by the jobs
    sources/    landed responses, pages and sheets turned into rows
    operators/  keyed time-series operators over curated rows
    plans/      composed jobs that read tables, write sinks and record health
    streaming/  Structured Streaming forms of the stateful jobs
"""

__version__ = "0.1.0"
