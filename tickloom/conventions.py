"""Market constants and labels shared by all reports."""

from datetime import date

# The exchange time zone is UTC+7, with no daylight saving time.
UTC_OFFSET_SECONDS = 7 * 3600
UTC_OFFSET_TEXT = "+07:00"

INDEX_SYMBOL = "MKTINDEX"
MAIN_EXCHANGE = "HOSE"
SESSIONS_PER_YEAR = 252
BOARD_LOT = 100

# Load prices from one year before the first report date to warm up the longest moving average.
HISTORY_START = date(2020, 6, 25)
REPORT_START = date(2021, 6, 25)
BREADTH_LENGTHS = (10, 20, 50, 200)

PRICE_FIELDS = ("open", "high", "low", "close")
BAR_FIELDS = (*PRICE_FIELDS, "volume")
BAR_KEY = ("symbol", "time")

# Values within this tolerance compare as equal, so floating-point error never triggers a signal.
TIE_TOLERANCE = 1e-9

WILDCARD = "*"
UNKNOWN = "unknown"
