"""Names and defaults shared by every job."""

# Indicator the dashboard shows by default: incidence rate per 100 000.
DEFAULT_INDICATOR = "HX_INC_0020"

# Second indicator used when comparing two related measures.
DEFAULT_PAIR_INDICATOR = "HX_MRT_0031"

# Preferred default selection of the comparison view, in preference order.
DEFAULT_CANDIDATES = ("India", "Nigeria", "South Africa", "China", "Brazil", "Indonesia")

# How many preferred names the comparison view selects by default.
DEFAULT_CANDIDATE_LIMIT = 4

# Top-n size of the ranking view (the dashboard offers 5, 10, 15 and 20).
DEFAULT_TOP_N = 10

# Text a CSV reader treats as missing, whole-field and case-sensitive
# (the default missing-value tokens of the common dataframe CSV reader).
MISSING_TOKENS = (
    "", "#N/A", "#N/A N/A", "#NA", "-1.#IND", "-1.#QNAN", "-NaN", "-nan",
    "1.#IND", "1.#QNAN", "<NA>", "N/A", "NA", "NULL", "NaN", "None", "n/a",
    "nan", "null",
)

# A field is numeric when it matches this pattern; group 1 is the number.
NUMERIC_PATTERN = r"^\s*([+-]?(?:\d+\.?\d*|\.\d+)(?:[eE][+-]?\d+)?)\s*$"

# Columns of the clean table and the typed panel, in saved order.
PANEL_COLUMNS = ("continent", "country_code", "year", "tb_incidence", "Country")

# Natural key of a feed record: one figure per indicator, place, year and breakdown.
NATURAL_KEY = ("IndicatorCode", "SpatialDim", "TimeDimensionValue", "Dim1", "Dim2")

# Dimension tables up to this many rows are broadcast to every task; larger
# ones are joined with a shuffle (adaptive execution splits skewed keys).
BROADCAST_MAX_ROWS = 500_000

# Breakdown code of figures that cover both sexes: a total, not a part.
BOTH_SEXES = "SEX_BTSX"
