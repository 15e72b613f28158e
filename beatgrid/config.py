"""Defaults shared by the operators.

Every value here is a default: the operators take it as a keyword argument so a
caller can run the same job for another city, calendar or slot layout.
"""

from __future__ import annotations

# Text values that mean "no value" in the raw report files. Matching is exact and
# case-sensitive: the first seven are the report publisher's own markers, the
# rest are the usual spreadsheet and dataframe spellings of a missing value.
NULL_TOKENS = (
    "", "NULL", "null", "S/D", "SD", "sd", "NA",
    "N/A", "n/a", "NaN", "nan", "-NaN", "-nan", "None", "<NA>",
    "#N/A", "#N/A N/A", "#NA", "-1.#IND", "-1.#QNAN", "1.#IND", "1.#QNAN",
)

# Raw report flag value that means "yes".
FLAG_TRUE = "SI"

# A day is cut into six bands of this many hours; weeks start on Monday (0).
BAND_HOURS = 4
BANDS = 24 // BAND_HOURS
DAYS = 7
SLOTS_PER_ZONE = DAYS * BANDS

# Band labels in band order (0 -> 00-04 ... 5 -> 20-24).
BAND_LABELS = ("00-04", "04-08", "08-12", "12-16", "16-20", "20-24")
# Weekday names used in the planning export, Monday first.
DAY_LABELS = ("Lunes", "Martes", "Miércoles", "Jueves", "Viernes", "Sábado", "Domingo")
# Header of the planning export: zone, day, band, weekly expected count,
# expected per km2, risk index.
EXPORT_HEADER = ("zona", "dia", "franja", "esperado_semanal", "esperado_por_km2", "indice_riesgo")
# Label prefix of a district in exports ("Comuna 3").
DISTRICT_LABEL = "Comuna"

# Dispatch desks without a time zone are in this one.
DEFAULT_TIME_ZONE = "America/Argentina/Buenos_Aires"

# Profiles look back this many days from the latest date (so 366 dates).
PROFILE_LOOKBACK_DAYS = 365
TOP_CATEGORIES = 4

# Local flat projection used for polygon areas: km per degree at this latitude.
AREA_LATITUDE = -34.61
KM_PER_DEGREE_LON_AT_EQUATOR = 111.32
KM_PER_DEGREE_LAT = 110.57
# A declared area property above this value is taken as square metres.
DECLARED_AREA_MIN_M2 = 1000.0
# Property keys (any case) that name a zone feature, in order of preference.
ZONE_NAME_KEYS = ("barrio", "nombre", "name")

# Hold-out sizes of the evaluations.
TEST_WEEKS = 26
TEST_DAYS = 90
CALIBRATION_DAYS = 90

# Feature windows.
SLOT_ROLL_WEEKS = (4, 8)
ZONE_CONTEXT_WEEKS = 4
DAILY_LAGS = (1, 7, 14)
DAILY_ROLLS = (7, 28)

# Shift alerts: recent and reference windows in data weeks, expected floor,
# z threshold and how many zones to list per direction.
ALERT_RECENT_WEEKS = 4
ALERT_REFERENCE_WEEKS = 12
ALERT_MIN_EXPECTED = 20.0
ALERT_Z = 2.0
ALERT_TOP = 6

# Forecast horizon and history shown before it.
HORIZON_DAYS = 14
HISTORY_DAYS = 60

# Conformal target coverage and quantile levels of the daily band.
TARGET_COVERAGE = 0.8
LOWER_QUANTILE = 0.1
UPPER_QUANTILE = 0.9

# Risk tiers on the rounded 0-100 index, map colour cap, peak list size.
RISK_HIGH = 75
RISK_MEDIUM = 40
MAP_CAP_QUANTILE = 0.95
TOP_PEAKS = 10

# Boosted-tree settings of the published models.
SLOT_MODEL = dict(rounds=300, rate=0.07, max_leaves=63, min_rows_per_leaf=50)
DAILY_MODEL = dict(rounds=400, rate=0.05, max_leaves=31, min_rows_per_leaf=20)
SEED = 42
