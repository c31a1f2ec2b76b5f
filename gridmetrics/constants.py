"""Domain constants.  Each one is also a default parameter of the functions that use it."""

from datetime import date

# Half-hour periods in a normal UTC day; completeness is measured against it.
PERIODS_PER_DAY = 48

# Period length in minutes.
PERIOD_MINUTES = 30

# The intensity index bands the feed may report, in order of severity.
INTENSITY_INDEX_VALUES = ("very low", "low", "moderate", "high", "very high")

# Indices that count as low carbon.
LOW_CARBON_INDEX_VALUES = ("very low", "low")

# Fuel categories of the fuel dimension; any other fuel is "other".
RENEWABLE_FUELS = ("wind", "solar", "hydro", "biomass")
FOSSIL_FUELS = ("gas", "coal")
FUEL_CATEGORY_VALUES = ("renewable", "fossil", "other")

# The nine fuels the feed normally reports, in the order it reports them.
STANDARD_FUELS = ("biomass", "coal", "imports", "gas", "nuclear", "other", "hydro", "solar", "wind")

# The national member of the region dimension.
NATIONAL_REGION_ID = 0
NATIONAL_REGION_NAME = "National Grid"

# Forecast-accuracy bands: unsigned error up to 10 is accurate, up to 30 close, else off.
ACCURATE_MAX_ERROR = 10
CLOSE_MAX_ERROR = 30

# Plausible range of national intensity, gCO2/kWh, bounds included.
INTENSITY_MIN = 0
INTENSITY_MAX = 1000

# Date spine of the calendar dimension: start included, end excluded.
SPINE_START = date(2022, 1, 1)
SPINE_END = date(2027, 1, 1)

# Days per backfill window.
BACKFILL_WINDOW_DAYS = 14

# Text written in place of a NULL field when building an MD5 surrogate key.
SURROGATE_KEY_NULL = "_dbt_utils_surrogate_key_null_"

# Dataset names of the feed and the zones.
NATIONAL_INTENSITY = "national_intensity"
NATIONAL_GENERATION = "national_generation_mix"
REGIONAL = "regional_intensity_generation_mix"
DATASETS = (NATIONAL_INTENSITY, NATIONAL_GENERATION, REGIONAL)

# Raw table names.
RAW_NATIONAL_INTENSITY = "raw_national_intensity"
RAW_GENERATION = "raw_generation"
RAW_REGIONAL = "raw_regional"
FEED_RESPONSES = "feed_responses"
RAW_TABLES = (RAW_NATIONAL_INTENSITY, RAW_GENERATION, RAW_REGIONAL)

# Which raw table each dataset loads into.
RAW_TABLE_OF_DATASET = {
    NATIONAL_INTENSITY: RAW_NATIONAL_INTENSITY,
    NATIONAL_GENERATION: RAW_GENERATION,
    REGIONAL: RAW_REGIONAL,
}
