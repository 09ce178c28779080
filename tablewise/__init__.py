"""tablewise: batch and streaming analytics on Spark for seated-event contact tracing,
customer purchase reporting, purchase-amount regression and word counts.

Every operator is a function from DataFrames to DataFrames built from Spark SQL and MLlib
primitives, so Catalyst plans it and the work runs in the executors. Readers and sinks live in
:mod:`tablewise.sources`, column expressions in :mod:`tablewise.functions`, the operators in
:mod:`tablewise.operators`, whole reports over a folder of tables in :mod:`tablewise.plans` and
the incremental versions in :mod:`tablewise.streaming`.
"""

__version__ = "0.1.0"
