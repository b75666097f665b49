"""Procurement and public-spending analytics on Spark DataFrames.

The package reads municipal procurement records (tenders, participations, item
bids, contracts, spending commitments, paid instalments and their reversals)
and public sanction registries, and derives ledgers, market indicators,
point-in-time supplier features and sanction labels from them.

Layout:

* ``schemas``   - declared table schemas and key column lists.
* ``sources``   - typed scans, raw sanction snapshots and validated loaders.
* ``functions`` - reusable column expressions (strict sums, text cleaning, dates).
* ``operators`` - pure DataFrame -> DataFrame operators; they trigger no action.
* ``plans``     - runnable jobs that read a data folder and chain operators.
* ``streaming`` - Structured Streaming versions of the ledger jobs.
"""

__version__ = "0.1.0"
