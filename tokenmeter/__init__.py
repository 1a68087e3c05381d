"""Token metering, budget enforcement and telemetry attribution on Apache Spark.

Each layer depends only on those listed before it:

- ``functions``: column expressions for money, calendars, limits and text.
- ``sources``: schema definitions, validating readers, writers and the state store.
- ``operators``: DataFrame transformations.
- ``models``: forecasting, segmentation and scoring models trained on the logs.
- ``plans``: restartable batch jobs that read, transform and publish tables.
- ``streaming``: Structured Streaming equivalents of the batch jobs.
- ``queries``: one entry point per report or job, run against a directory of tables.
"""

__version__ = "0.2.0"
