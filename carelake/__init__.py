"""carelake: a PySpark analytics engine for hospital records.

Seven raw hospital feeds (patients, appointments, diagnoses, medications, lab
results, bills and visit history) are landed with lineage, merged into current
state per key, standardized under declarative data-quality rules, and turned
into patient, clinical, financial, doctor, adherence and risk marts with the
KPIs, reports, dashboard datasets and audits that run on them.

Every step is a DataFrame -> DataFrame function on open-source Apache Spark;
I/O happens only at the edges (``carelake.sources``, ``carelake.plans.warehouse`` and
``carelake.streaming``).
"""

from carelake.context import RunContext, DEFAULT_CONTEXT

__all__ = ["RunContext", "DEFAULT_CONTEXT"]
