"""Small raw tables built in the tests: a loaded sample with known daily results, and odd rows.

All values are made up for the tests.
"""

from datetime import date, datetime

from gridmetrics import schemas

LOADED = datetime(2022, 1, 2, 2, 0)
DAY = date(2022, 1, 1)


def loaded(start: str, end: str, *values) -> tuple:
    """A row of DAY for the half-hour between two times of day."""
    return (f"{DAY}T{start}Z", f"{DAY}T{end}Z", *values, LOADED, DAY)


def national_rows():
    return [loaded("06:00", "06:30", 120, 126, "low"), loaded("06:30", "07:00", 140, 135, "moderate"),
            loaded("07:00", "07:30", 151, None, "moderate")]


def generation_rows():
    return [loaded("06:00", "06:30", "solar", 12.5), loaded("06:30", "07:00", "solar", 17.5),
            loaded("06:00", "06:30", "nuclear", 30.25), loaded("06:00", "06:30", "coal", 4.75)]


def regional_rows():
    return [loaded("06:00", "06:30", 7, "Harbour Networks", "East Coast", 64, "low", "hydro", 61.5)]


def raw_tables(spark, national=None, generation=None, regional=None):
    return {
        "raw_national_intensity": spark.createDataFrame(national if national is not None else national_rows(),
                                                        schemas.RAW_NATIONAL_INTENSITY),
        "raw_generation": spark.createDataFrame(generation if generation is not None else generation_rows(),
                                                schemas.RAW_GENERATION),
        "raw_regional": spark.createDataFrame(regional if regional is not None else regional_rows(),
                                              schemas.RAW_REGIONAL),
    }
