"""lodestar: DataFrame jobs for activity rollups, record cleaning, a restaurant
warehouse, review text, graphs, recommendation and exploratory statistics.

Every job is a plain function over Spark DataFrames. Operators in
``lodestar.operators`` and column expressions in ``lodestar.functions`` are
generic; ``lodestar.plans`` binds them to concrete tables; ``lodestar.sources``
reads and writes data; ``lodestar.streaming`` keeps tables current as files land.
"""

__version__ = "0.1.0"
