"""SQL access to the label rules.

``function(status, code)`` flags a default month and ``masker(rate)`` turns a
loan's default share into its label. Both are SQL functions, so a query that
calls them is planned and code-generated like any built-in expression.
"""

from __future__ import annotations

from pyspark.sql import SparkSession

from loanrisk import schema

_CODES = ", ".join(f"'{c}'" for c in schema.DEFAULT_ZERO_BALANCE_CODES)

FLAG_FUNCTION_SQL = f"""
CREATE OR REPLACE TEMPORARY FUNCTION `function`(status INT, code STRING)
RETURNS INT
RETURN CASE
  WHEN coalesce(status >= {schema.DEFAULT_DELINQUENCY_MONTHS}, false) THEN 1
  WHEN coalesce(code IN ({_CODES}), false) THEN 1
  ELSE 0
END
"""

LABEL_FUNCTION_SQL = f"""
CREATE OR REPLACE TEMPORARY FUNCTION masker(rate DOUBLE)
RETURNS INT
RETURN CASE WHEN coalesce(rate >= {schema.DEFAULT_RATE_THRESHOLD}, false) THEN 1 ELSE 0 END
"""


def register_label_functions(spark: SparkSession) -> None:
    """Register ``function`` and ``masker`` as session SQL functions."""
    spark.sql(FLAG_FUNCTION_SQL)
    spark.sql(LABEL_FUNCTION_SQL)
