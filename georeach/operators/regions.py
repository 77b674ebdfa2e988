"""Region lookups: a region's ZIP codes from the national ZIP list and a city list."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..functions.text import pad_four_digit_postal_code, pad_postal_code

LOCATION_TYPES = ("PRIMARY", "ACCEPTABLE")
LOOKUP_COLUMNS = ("postal_code", "City", "State")


def zip_candidates(zips: DataFrame, location_types: Sequence[str] = LOCATION_TYPES, states: Sequence[str] | None = None) -> DataFrame:
    """ZIP rows of the wanted location types (and states, if given): Zipcode, City, State."""
    cond = F.col("LocationType").isin(*location_types)
    if states is not None:
        cond = cond & F.col("State").isin(*states)
    return zips.where(cond).select("Zipcode", "City", "State")


def zips_in_cities(zips: DataFrame, cities: DataFrame) -> DataFrame:
    """Rows whose city is on its own state's list; exact, case-sensitive text.

    The city list is small, but it is not forced into a broadcast: Spark
    broadcasts it when its measured size is under the broadcast threshold
    (adaptive execution re-plans from runtime statistics) and shuffles
    otherwise.
    """
    return zips.join(cities.select("State", "City").distinct(), ["State", "City"], "left_semi")


def normalize_postal_codes(df: DataFrame, column: str = "Zipcode", as_written: bool = False) -> DataFrame:
    """Restore leading zeros that a numeric import dropped."""
    fix = pad_four_digit_postal_code if as_written else pad_postal_code
    return df.withColumn(column, fix(F.col(column)))


def metro_zipcodes(zips: DataFrame, cities: DataFrame, area: str | None = None, as_written: bool = False) -> DataFrame:
    """The region's ZIP lookup as distinct (postal_code, City, State).

    `cities` is (area, State, City) or (State, City); `area` picks one region.
    City and State keep their source text. A ZIP under two city names gives two rows.
    """
    if area is not None:
        cities = cities.where(F.col("area") == area)
    picked = zips_in_cities(zip_candidates(zips), cities)
    fixed = normalize_postal_codes(picked, "Zipcode", as_written)
    return fixed.select(F.col("Zipcode").alias("postal_code"), "City", "State").distinct()


def region_zipcodes(zips: DataFrame, cities: DataFrame) -> DataFrame:
    """The ZIP lookups of all regions as distinct (area, postal_code, City, State)."""
    picked = zip_candidates(zips).join(cities.select("area", "State", "City").distinct(), ["State", "City"], "inner")
    return picked.select("area", pad_postal_code("Zipcode").alias("postal_code"), "City", "State").distinct()


def metro_zipcodes_by_area(zips: DataFrame, cities: DataFrame) -> DataFrame:
    """Distinct (area, postal_code) of every region in the city list at once."""
    return region_zipcodes(zips, cities).select("area", "postal_code").distinct()


def areas(cities: DataFrame) -> DataFrame:
    """Distinct region names of the city list."""
    return cities.select("area").distinct()
