"""Reason codes for violations and rejected changes. These strings appear in ``reason`` columns."""

# Key constraints
NULL_KEY = "NULL_KEY"
DUPLICATE_KEY = "DUPLICATE_KEY"
MISSING_PARENT = "MISSING_PARENT"
STILL_REFERENCED = "STILL_REFERENCED"
NOT_FOUND = "NOT_FOUND"
NO_CHILDREN = "NO_CHILDREN"

# Table reconciliation
ONLY_IN_SOURCE = "ONLY_IN_SOURCE"
ONLY_IN_STORED = "ONLY_IN_STORED"
DIFFERENT = "DIFFERENT"

# Column value constraints
CHECK_FAILED = "CHECK_FAILED"
NUMBER_TOO_WIDE = "NUMBER_TOO_WIDE"
STRING_TOO_LONG = "STRING_TOO_LONG"

# Aggregate limits
OVER_CAPACITY = "OVER_CAPACITY"
OVER_QUOTA = "OVER_QUOTA"

# Staffing rules
SALARY_DECREASE = "SALARY_DECREASE"
HOURS_INCREASE = "HOURS_INCREASE"
CAPACITY_BELOW_LOAD = "CAPACITY_BELOW_LOAD"
LEAD_QUOTA = "LEAD_QUOTA"
DEPARTMENT_QUOTA = "DEPARTMENT_QUOTA"
HEAD_OUTEARNED = "HEAD_OUTEARNED"

# Unrecognized requests
UNKNOWN_PROCEDURE = "UNKNOWN_PROCEDURE"
UNKNOWN_CHANGE = "UNKNOWN_CHANGE"

# Delivery errors
OUT_OF_ORDER = "OUT_OF_ORDER"
INCOMPLETE = "INCOMPLETE"
