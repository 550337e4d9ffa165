"""tillage: feature preparation, model evaluation and enrichment jobs on Spark DataFrames.

Operators are ``DataFrame -> DataFrame`` functions that compose with ``df.transform``.
``tillage.plans`` binds them to whole-table jobs that read Parquet tables from a folder.
"""

__all__ = ["session", "sources", "functions", "operators", "models", "plans", "streaming"]
