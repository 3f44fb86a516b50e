"""Column layouts, sentinel codes and cleaning rules of the loan data.

The origination file is headerless and positional: 31 fields in a fixed order
with declared types. The monthly performance file is read as text only, so
codes such as ``'03'`` keep their leading zeros.
"""

from __future__ import annotations

from pyspark.sql import types as T

KEY = "loan_sequence_number"

# The 31 origination fields in file order, with the type each position is read as.
ORIGINATION_FIELDS: list[tuple[str, T.DataType]] = [
    ("credit_score", T.IntegerType()),
    ("first_payment_date", T.IntegerType()),
    ("first_time_homebuyer_flag", T.StringType()),
    ("maturity_date", T.IntegerType()),
    ("msa", T.DoubleType()),
    ("mi_pct", T.DoubleType()),
    ("number_of_units", T.StringType()),
    ("occupancy_status", T.StringType()),
    ("cltv", T.DoubleType()),
    ("dti", T.DoubleType()),
    ("original_upb", T.LongType()),
    ("ltv", T.DoubleType()),
    ("original_interest_rate", T.DoubleType()),
    ("channel", T.StringType()),
    ("ppm_flag", T.StringType()),
    ("product_type", T.StringType()),
    ("property_state", T.StringType()),
    ("property_type", T.StringType()),
    ("postal_code", T.IntegerType()),
    ("loan_sequence_number", T.StringType()),
    ("loan_purpose", T.StringType()),
    ("original_loan_term", T.IntegerType()),
    ("number_of_borrowers", T.IntegerType()),
    ("seller_name", T.StringType()),
    ("servicer_name", T.StringType()),
    ("super_conforming_flag", T.StringType()),
    ("pre_harp_loan_sequence_number", T.StringType()),
    ("program_indicator", T.StringType()),
    ("harp_indicator", T.StringType()),
    ("property_valuation_method", T.StringType()),
    ("io_indicator", T.StringType()),
]

ORIGINATION_COLUMNS = [name for name, _ in ORIGINATION_FIELDS]

ORIGINATION_SCHEMA = T.StructType(
    [T.StructField(name, dtype, True) for name, dtype in ORIGINATION_FIELDS]
)

# The 16 origination fields that feature preparation keeps.
FEATURE_SOURCE_COLUMNS = [
    "credit_score",
    "first_time_homebuyer_flag",
    "msa",
    "mi_pct",
    "number_of_units",
    "occupancy_status",
    "cltv",
    "dti",
    "original_upb",
    "ltv",
    "original_interest_rate",
    "property_type",
    "loan_sequence_number",
    "loan_purpose",
    "original_loan_term",
    "property_valuation_method",
]

# The first 16 fields of the monthly performance file, all read as text.
PERFORMANCE_TEXT_COLUMNS = [
    "loan_sequence_number",
    "monthly_reporting_period",
    "current_actual_upb",
    "current_loan_delinquency_status",
    "loan_age",
    "remaining_months_to_legal_maturity",
    "repurchase_flag",
    "modification_flag",
    "zero_balance_code",
    "zero_balance_effective_date",
    "current_interest_rate",
    "current_deferred_upb",
    "due_date_of_last_paid_installment",
    "net_sales_proceeds",
    "actual_loss_calculation",
    "estimated_ltv",
]

PERFORMANCE_SCHEMA = T.StructType(
    [T.StructField(name, T.StringType(), True) for name in PERFORMANCE_TEXT_COLUMNS]
    + [T.StructField("delivered_at", T.TimestampType(), True)]
)

PERFORMANCE_COLUMNS = PERFORMANCE_TEXT_COLUMNS + ["delivered_at"]

ORIGINATION_TEXT_SCHEMA = T.StructType(
    [
        T.StructField("line_id", T.LongType(), True),
        T.StructField("source_file", T.StringType(), True),
        T.StructField("line", T.StringType(), True),
    ]
)

# Credit score sentinel meaning "not available"; such rows are unusable.
UNKNOWN_CREDIT_SCORE = 9999

# Fill rules for feature preparation, as (sentinel, replacement) per column.
# A null is always replaced as well; text matches whole values exactly.
CATEGORY_FILLS: dict[str, tuple[str, str]] = {
    "first_time_homebuyer_flag": ("9", "N"),
    "number_of_units": ("999", "1"),
    "occupancy_status": ("9", "P"),
    "property_valuation_method": ("9", "3"),
    "property_type": ("99", "SF"),
    "loan_purpose": ("9", "R"),
}

# Columns whose null and 999 sentinel are replaced by a mean that counts the 999s.
SENTINEL_MEAN_COLUMNS = ["cltv", "dti", "ltv"]
NUMERIC_SENTINEL = 999.0

# Columns whose nulls are replaced by their mean (no sentinel).
MEAN_FILL_COLUMNS = ["msa", "original_interest_rate"]

# MI percent: null or 999 becomes 0.
MI_PCT_FILL = 0.0
# Loan term: null becomes 365.
LOAN_TERM_FILL = 365

# Categorical columns, in the order their indicator columns are laid out.
CATEGORICAL_COLUMNS = [
    "number_of_units",
    "occupancy_status",
    "first_time_homebuyer_flag",
    "property_type",
    "loan_purpose",
    "property_valuation_method",
]
MIN_MAX_COLUMNS = ["mi_pct", "original_loan_term"]
STANDARDIZED_COLUMNS = ["msa", "original_interest_rate", "original_upb"]
PASSTHROUGH_COLUMNS = ["credit_score", "cltv", "dti", "ltv"]

# Numeric feature columns in the stored feature table, after the indicator map.
NUMERIC_FEATURE_COLUMNS = MIN_MAX_COLUMNS + STANDARDIZED_COLUMNS + PASSTHROUGH_COLUMNS

# "Not available" codes per origination column, used by the load profile.
ORIGINATION_SENTINELS: dict[str, list] = {
    "credit_score": [9999],
    "mi_pct": [999.0],
    "cltv": [999.0],
    "dti": [999.0],
    "ltv": [999.0],
    "number_of_units": ["99", "999"],
    "first_time_homebuyer_flag": ["9"],
    "occupancy_status": ["9"],
    "loan_purpose": ["9"],
    "property_valuation_method": ["9"],
    "channel": ["9"],
    "property_type": ["99"],
    "number_of_borrowers": [99],
}

# Monthly status recoding used by label derivation: whole-value text codes.
STATUS_CODES: dict[str, int] = {"XX": -1, "R": -10, "Space (3)": -12}
MISSING_STATUS = -1

# Zero-balance codes that make a month a default: short sale, repurchase, REO disposition.
DEFAULT_ZERO_BALANCE_CODES = ["03", "06", "09"]
# Months delinquent from which a month is a default (90 days or more).
DEFAULT_DELINQUENCY_MONTHS = 3
# A loan is labelled a default when at least this share of its months are flagged.
DEFAULT_RATE_THRESHOLD = 0.5

# Zero-balance code of a full prepayment.
PREPAID_ZERO_BALANCE_CODE = "01"

# Delinquency buckets of the monthly reports.
DELINQUENCY_BUCKETS = ["0", "1", "2", "3+", "other"]
