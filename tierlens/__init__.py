"""tierlens: seller-risk analytics for multi-seller marketplaces on Apache Spark.

Every relation is a pure DataFrame function. The layers are:

- ``sources``: read the raw tables with fixed types, register views, publish snapshots.
- ``operators``: staging, order facts, seller metrics, marts, audits, checks and reports.
- ``plans``: the relation model that wires the layers together, and one job per query.
- ``streaming``: order facts and the seller scorecard maintained from streams.
- ``functions``: exact decimal arithmetic, distributed ranking and joins that large groups don't stall.
"""

__version__ = "0.1.0"
