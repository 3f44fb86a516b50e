"""Hand-sized inputs with every sentinel, null and boundary, against values
worked out by hand. All rows are made up for the tests."""

import pytest
from pyspark.sql import Row

from loanrisk import schema
from loanrisk.operators import labels, origination

# Made-up origination lines: A is clean, B to D carry sentinels and nulls, and
# E to H must be dropped (sentinel score, null score, null key, null balance);
# their extreme MSA must not reach the means.
ORIGINATION_LINES = [
    "700|0|Y|0|10000|25|1|P|80|30|100000|80|4.0|x|x|x|x|SF|0|A|P|360|1|x|x|x|x|x|x|2|x",
    "650|0|9|0|30000|999|2|9|999|40|300000|60|5.0|x|x|x|x|99|0|B|9|180|1|x|x|x|x|x|x|9|x",
    "800|0||0|||||61|999|100000|||x|x|x|x||0|C|||1|x|x|x|x|x|x||x",
    "750|0|N|0|20000|10|999|I|||300000|999|6.0|x|x|x|x|CO|0|D|C|360|1|x|x|x|x|x|x|1|x",
    "9999|0|N|0|90000|0|1|P|80|30|100000|80|4.0|x|x|x|x|SF|0|E|P|360|1|x|x|x|x|x|x|2|x",
    "|0|N|0|90000|0|1|P|80|30|100000|80|4.0|x|x|x|x|SF|0|F|P|360|1|x|x|x|x|x|x|2|x",
    "700|0|N|0|90000|0|1|P|80|30|100000|80|4.0|x|x|x|x|SF|0||P|360|1|x|x|x|x|x|x|2|x",
    "700|0|N|0|90000|0|1|P|80|30||80|4.0|x|x|x|x|SF|0|H|P|360|1|x|x|x|x|x|x|2|x",
]

EXPECTED_CLEAN = {
    "A": dict(number_of_units="1", occupancy_status="P", first_time_homebuyer_flag="Y", property_type="SF",
              loan_purpose="P", property_valuation_method="2", cltv=80, dti=30, ltv=80, credit_score=700),
    "B": dict(number_of_units="2", occupancy_status="P", first_time_homebuyer_flag="N", property_type="SF",
              loan_purpose="R", property_valuation_method="3", cltv=380, dti=40, ltv=60, credit_score=650),
    "C": dict(number_of_units="1", occupancy_status="P", first_time_homebuyer_flag="N", property_type="SF",
              loan_purpose="R", property_valuation_method="3", cltv=61, dti=356.333333, ltv=379.666667,
              credit_score=800),
    "D": dict(number_of_units="1", occupancy_status="I", first_time_homebuyer_flag="N", property_type="CO",
              loan_purpose="C", property_valuation_method="1", cltv=380, dti=356.333333, ltv=379.666667,
              credit_score=750),
}

EXPECTED_SCALED = {
    "A": dict(mi_pct=1.0, original_loan_term=0.972973, msa=-1.414214, original_interest_rate=-1.414214, original_upb=-1.0),
    "B": dict(mi_pct=0.0, original_loan_term=0.0, msa=1.414214, original_interest_rate=0.0, original_upb=1.0),
    "C": dict(mi_pct=0.0, original_loan_term=1.0, msa=0.0, original_interest_rate=0.0, original_upb=-1.0),
    "D": dict(mi_pct=0.4, original_loan_term=0.972973, msa=0.0, original_interest_rate=1.414214, original_upb=1.0),
}


# Made-up monthly lines (9 fields): the status 2/3 boundary, the 0.5 tie,
# unknown statuses in the denominator, every default code, '3' that is not '03',
# and unlisted statuses that must not raise.
PERFORMANCE_LINES = [
    "A|x|x|0|x|x|x|x|",
    "A|x|x|2|x|x|x|x|01",
    "B|x|x|0|x|x|x|x|",
    "B|x|x|3|x|x|x|x|",
    "C|x|x|XX|x|x|x|x|",
    "C|x|x||x|x|x|x|",
    "C|x|x|12|x|x|x|x|",
    "D|x|x|R|x|x|x|x|09",
    "D|x|x|0|x|x|x|x|03",
    "D|x|x|Space (3)|x|x|x|x|06",
    "D|x|x|1|x|x|x|x|3",
    "Z|x|x|R|x|x|x|x|",
    "Z|x|x|   |x|x|x|x|",
    "Z|x|x|RA|x|x|x|x|",
    "Z|x|x|RA|x|x|x|x|09",
]

EXPECTED_LABELS = {"A": (0.0, 0), "B": (0.5, 1), "C": (1 / 3, 0), "D": (0.75, 1), "Z": (0.25, 0)}


def test_status_recoding(spark):
    from loanrisk.functions import status as st

    values = [None, "XX", "R", "Space (3)", "12", " 3 ", "   ", "RA", "x2"]
    df = spark.createDataFrame([Row(s=v) for v in values], "s string")
    got = [r["v"] for r in df.select(st.recode_status("s").alias("v")).collect()]
    assert got == [-1, -1, -10, -12, 12, 3, None, None, None]
