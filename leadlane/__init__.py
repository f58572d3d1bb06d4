"""Order lead-time analytics and factory reassignment on Apache Spark.

The package turns a landing log of order lines into a prepared table, trains
lead-time models on a chronological split, scores every product and route
against every alternative factory, clusters shipping routes and derives the
report tables of a planning dashboard. Every step is a DataFrame-in,
DataFrame-out function; paths appear only in sources and sinks.
"""

from leadlane.config import Defaults

__all__ = ["Defaults"]
