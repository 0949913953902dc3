"""feedmatch: reconcile a payment processor's feed against a company ledger on Spark.

The package is a set of functions from DataFrames to DataFrames.  Nothing runs
until a sink (a write, a count, a collect by the caller) asks for rows, so every
plan below is a single lazy Catalyst plan that Spark is free to optimize.

Layout:

- ``functions``: column expressions (parsing the raw text, cent rounding,
  whole-day gaps, hashed row selectors).
- ``sources``: reading raw feeds, typing them, schema checks, and the sinks
  (CSV folders, JSON summary, catalog tables, sorted exports).
- ``operators``: the reconciliation steps (duplicate flags, id pass, heuristic
  pass, verdict, reason codes) and the extra operators (fault injection, data
  quality, id clusters, pair assignment, sketches, sampling, scoring).
- ``plans``: whole jobs built from the operators (the reconciliation itself,
  its summaries and breakdowns, multi-setting runs).
- ``streaming``: Structured Streaming jobs over landing folders.
"""

from feedmatch.rules import Rules, DEFAULT, STRICT, LOOSE

__all__ = ["Rules", "DEFAULT", "STRICT", "LOOSE"]
