"""Column expressions shared by every job."""

from fundscope.functions.numeric import (
    as_col, is_finite, natural_log, ratio, round_half_even, count_distinct_with_null,
)
from fundscope.functions.keys import (
    strip_ws, normalise_country, normalise_category, success_flag, blank_to_null,
)
