"""Fixed vocabulary of the statement data and the dashboards."""

# Statement functions of the data API, in load order.
STATEMENT_TYPES = ("INCOME_STATEMENT", "BALANCE_SHEET", "CASH_FLOW")
OVERVIEW = "OVERVIEW"

# Text of the API's rate-limit notice (matched case-sensitively inside "Information").
THROTTLE_MARKER = "API call frequency"

# Reason reported for a response that carries neither a report list nor a message.
NO_DATA_REASON = "No data"

# Key holding a report's period end inside an annual report.
DATE_KEY = "fiscalDateEnding"

# Number of latest annual reports a fetch keeps.
REPORTS_KEPT = 3

# The six KPI inputs: metric name as the API sends it -> wide column name.
KPI_INPUTS = (
    ("totalRevenue", "total_revenue"),
    ("grossProfit", "gross_profit"),
    ("operatingIncome", "operating_income"),
    ("netIncome", "net_income"),
    ("totalCurrentAssets", "total_current_assets"),
    ("totalCurrentLiabilities", "total_current_liabilities"),
)
KPI_INPUT_NAMES = tuple(name for name, _ in KPI_INPUTS)
WIDE_MEASURES = tuple(col for _, col in KPI_INPUTS)

# Substitute for an exact zero in a ratio denominator.
ZERO_SUBSTITUTE = 1e-9

# KPI columns in display order.
KPI_COLUMNS = (
    "gross_margin_pct",
    "operating_margin_pct",
    "net_margin_pct",
    "current_ratio",
    "revenue_yoy_growth_pct",
)

# Chart each KPI is drawn on.
KPI_CHARTS = (
    ("gross_margin_pct", "margins"),
    ("operating_margin_pct", "margins"),
    ("net_margin_pct", "margins"),
    ("current_ratio", "current_ratio"),
    ("revenue_yoy_growth_pct", "revenue_growth"),
)

# Daily call quota of the API key and calls spent per company refresh.
DAILY_CALL_QUOTA = 25
CALLS_PER_COMPANY = 3
DEFAULT_BATCH_SIZE = 8

# Seconds after which a landed response counts as late.
LATE_AFTER_SECONDS = 3600
# Lateness tolerated by event-time monitors.
STREAM_LATENESS = "24 hours"
