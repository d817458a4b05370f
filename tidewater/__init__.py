"""tidewater: event-stream analytics on Spark DataFrames.

Keyed running aggregates, time and count windows, late-data handling,
timer-style alerts, sequence pattern matching and ready-made pipelines
(hot items, visitors, click fraud, login attacks, order timeouts, payment
reconciliation), each a plain function from DataFrames to a DataFrame.
"""

__version__ = "0.1.0"
