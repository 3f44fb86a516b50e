"""loanrisk: mortgage default risk analytics on Apache Spark.

The package turns loan origination records and monthly performance records into
model features, per-loan default labels, a logistic regression default model and
a set of portfolio reports. Everything is expressed as Spark DataFrame / SQL /
MLlib / Structured Streaming jobs; only small fitted aggregates (means,
vocabularies, model coefficients) are ever collected to the application.

Layout:

- ``schema``      column layouts, sentinel codes and fill rules
- ``session``     session settings and the shared work folder
- ``functions``   column expressions (status parsing, flags, periods, fills)
- ``sources``     scans, text parsing and sinks
- ``operators``   DataFrame-in / DataFrame-out building blocks
- ``plans``       end-to-end jobs that read a folder of tables
- ``streaming``   Structured Streaming versions of the label and status jobs
"""

__all__ = ["schema", "session"]
