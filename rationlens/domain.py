"""Domain constants for the ration panel and settings shared by all jobs."""

from fractions import Fraction

# The panel's month index runs from 1 (January of FIRST_YEAR) to LAST_MONTH.
FIRST_YEAR = 2019
LAST_MONTH = 180

# Rationed commodities.
COMMODITIES = ("Rice", "Wheat", "Sugar", "Dal", "Kerosene", "Edible Oil")

# Fraud categories used by auditors.
FRAUD_TYPES = ("over_withdrawal", "diversion", "ghost")

# Composite keys for a series (one commodity in one district) and for one month of a series.
SERIES_KEY = ("state", "district", "commodity")
SERIES_MONTH_KEY = (*SERIES_KEY, "month")

# Deduplication order: among reports for the same series and month, keep the one that sorts last.
REPORT_ORDER_COLUMNS = ("reported_at", "record_id")

# Numeric report columns: the reported measures and the ratios derived from them.
AMOUNT_COLUMNS = ("allocation", "offtake")
CONTEXT_COLUMNS = ("price_index", "rainfall", "transport_cost", "storage_loss")
MEASURE_COLUMNS = (*AMOUNT_COLUMNS, "hh_count", *CONTEXT_COLUMNS)
RATIO_COLUMNS = ("leakage_pct", "offtake_pct", "per_hh_offtake")

# Ordered input features for the anomaly detectors and the offtake forecasters, respectively.
FEATURE_COLUMNS = (*AMOUNT_COLUMNS, *RATIO_COLUMNS, *CONTEXT_COLUMNS)
PREDICTOR_COLUMNS = ("month", "hh_count", "price_index", "rainfall")

# Models are trained on months up to the cutoff and evaluated on later months.
TRAINING_CUTOFF = 80

# Fraction of reports included in a training sample.
SAMPLE_FRACTION = 0.25

# A report is flagged as an anomaly if its score exceeds this quantile of the scores.
ANOMALY_QUANTILE = Fraction(95, 100)

# Names used to exchange the production model and its candidate replacement.
CURRENT = "current"
CANDIDATE = "candidate"

# Dashboard filter value that selects all states.
ALL_STATES = "All"

SEED = 42
