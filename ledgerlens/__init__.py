"""ledgerlens: spending analytics over bank and card statement exports, on Spark.

Statement CSV files (stored as a table of file versions and a table of their
physical lines) are rebuilt into records, validated per layout, normalised to
dated, signed transactions, and turned into per-statement, per-merchant and
merchant-by-month reports. See README.md for the list of jobs.
"""

__version__ = "0.1.0"
