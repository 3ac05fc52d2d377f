"""labspark: laboratory catalogue, pricing, billing and results analytics on Spark.

The package is a set of functions from DataFrames to DataFrames.  Tables are
read with declared schemas (:mod:`labspark.sources`), transformed with
DataFrame operators (:mod:`labspark.operators`), and published as immutable
snapshots.  :mod:`labspark.plans` wires the operators into runnable jobs over a
dataset root; :mod:`labspark.streaming` keeps the same results current from
streams.
"""

from labspark.session import build_session, shared_dir

__all__ = ["build_session", "shared_dir"]
