"""Default parameters for the standard reports."""

from datetime import date

# Dialling codes of the four large cities (010, 020, 021 and 0755), as integers.
LARGE_CITIES = (10, 20, 21, 755)

# Food category codes.
MILK_TEA = 1
FAST_FOOD = 2

# Number of shops in each top-N report.
TOP_N_TURNOVER = 10
TOP_N_POPULAR = 5
TOP_N_RETENTION = 3
TOP_N_VIEWED = 50

# Retention reporting period, from the base day to the last day inclusive.
OCTOBER_FIRST = date(2016, 10, 1)
OCTOBER_LAST = date(2016, 10, 31)

# Prediction period.
NOVEMBER_FIRST = date(2016, 11, 1)
NOVEMBER_LAST = date(2016, 11, 30)
