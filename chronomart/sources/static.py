"""Static dimensions: the ISO 3166-1 country list and the day calendar."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

COUNTRY_SCHEMA = T.StructType(
    [
        T.StructField("country_iso_code_2_digits", T.StringType(), False),
        T.StructField("country_iso_code_3_digits", T.StringType(), False),
        T.StructField("country_name_official", T.StringType(), False),
        T.StructField("country_name", T.StringType(), False),
    ]
)

# Short country names this dimension uses where they differ from the JVM's English names after
# the spelling rule of ``_conform_name`` ("&" -> "and", "St." -> "Saint", straight apostrophe).
# Note that VG and VI share one name on purpose.
COUNTRY_NAME_CHOICES = {
    "BN": "Brunei Darussalam",
    "BQ": "Bonaire, Sint Eustatius and Saba",
    "CD": "Democratic Republic of the Congo",
    "CG": "Congo",
    "CV": "Cabo Verde",
    "FK": "Falkland Islands [Malvinas]",
    "GS": "South Georgia and the South Sandwich Islands",
    "HK": "Hong Kong",
    "HM": "Heard Island and McDonald Islands",
    "MF": "Saint Martin (French part)",
    "MM": "Myanmar",
    "MO": "Macao",
    "PN": "Pitcairn",
    "PS": "Palestine",
    "SH": "Saint Helena, Ascension and Tristan da Cunha",
    "ST": "Sao Tome and Principe",
    "SX": "Sint Maarten (Dutch part)",
    "TR": "Türkiye",
    "UM": "United States Minor Outlying Islands",
    "US": "United States of America",
    "VA": "Holy See",
    "VC": "Saint Vincent and the Grenadines",
    "VG": "Virgin Islands",
    "VI": "Virgin Islands",
}

# Official names where they differ from the short ones, as the ISO 3166 list states them.
COUNTRY_OFFICIAL_NAMES = {
    "AE": "United Arab Emirates (the)",
    "BO": "Bolivia (Plurinational State of)",
    "BS": "Bahamas (The)",
    "CC": "Cocos (Keeling) Islands (the)",
    "CD": "Congo (the Democratic Republic of the)",
    "CF": "Central African Republic (the)",
    "CG": "Congo (the)",
    "CK": "Cook Islands (the)",
    "DO": "Dominican Republic (the)",
    "EH": "Western Sahara*",
    "FK": "Falkland Islands (the) [Malvinas]",
    "FM": "Micronesia (Federated States of)",
    "FO": "Faroe Islands (the)",
    "GB": "United Kingdom of Great Britain and Northern Ireland (the)",
    "GM": "Gambia (the)",
    "IO": "British Indian Ocean Territory (the)",
    "IR": "Iran (Islamic Republic of)",
    "KM": "Comoros (the)",
    "KP": "Korea (the Democratic People's Republic of)",
    "KR": "Korea (the Republic of)",
    "KY": "Cayman Islands (the)",
    "LA": "Lao People's Democratic Republic (the)",
    "MD": "Moldova (the Republic of)",
    "MH": "Marshall Islands (the)",
    "MP": "Northern Mariana Islands (the)",
    "NE": "Niger (the)",
    "NL": "Netherlands (Kingdom of the)",
    "PH": "Philippines (the)",
    "PS": "Palestine, State of",
    "RU": "Russian Federation (the)",
    "SD": "Sudan (the)",
    "SY": "Syrian Arab Republic (the)",
    "TC": "Turks and Caicos Islands (the)",
    "TF": "French Southern Territories (the)",
    "TW": "Taiwan (Province of China)",
    "TZ": "Tanzania, the United Republic of",
    "UM": "United States Minor Outlying Islands (the)",
    "US": "United States of America (the)",
    "VA": "Holy See (the)",
    "VE": "Venezuela (Bolivarian Republic of)",
    "VG": "Virgin Islands (British)",
    "VI": "Virgin Islands (U.S.)",
    "VN": "Viet Nam",
}


def _conform_name(name: str) -> str:
    return name.replace(" & ", " and ").replace("St. ", "Saint ").replace("’", "'")


_COUNTRY_ROWS: list[tuple[str, str, str, str]] = []


def country_rows(spark: SparkSession) -> list[tuple[str, str, str, str]]:
    """ISO 3166-1 codes as shipped with the JVM's locale data, with English names."""
    if not _COUNTRY_ROWS:
        _COUNTRY_ROWS.extend(_read_country_rows(spark))
    return list(_COUNTRY_ROWS)


def _read_country_rows(spark: SparkSession) -> list[tuple[str, str, str, str]]:
    locale = spark.sparkContext._jvm.java.util.Locale
    english = locale.ENGLISH
    rows = []
    for code in sorted(locale.getISOCountries()):
        country = locale("", code)
        name = COUNTRY_NAME_CHOICES.get(code) or _conform_name(country.getDisplayCountry(english))
        rows.append((code, country.getISO3Country(), COUNTRY_OFFICIAL_NAMES.get(code, name), name))
    return rows


def dim_countries(spark: SparkSession) -> DataFrame:
    """Country dimension: alpha-2 code, alpha-3 code, official and short English name.

    A small local relation (one row per ISO code), safe to broadcast into lookups.
    """
    return spark.createDataFrame(country_rows(spark), COUNTRY_SCHEMA)


CALENDAR_START = dt.date(2010, 1, 1)
CALENDAR_DAYS = 365_001


def date_spine(spark: SparkSession, start: dt.date, days: int, name: str = "date_sk") -> DataFrame:
    """One row per day from ``start`` for ``days`` days, generated in parallel by ``range``."""
    return spark.range(days).select(F.date_add(F.lit(start), F.col("id").cast("int")).alias(name))


def dim_date(
    spark: SparkSession, start: dt.date = CALENDAR_START, days: int = CALENDAR_DAYS
) -> DataFrame:
    """Day calendar with week (ISO, Monday-based), month, quarter and year starts and ends."""
    day = F.col("date_sk")
    week_start = F.trunc(day, "week")
    quarter_start = F.trunc(day, "quarter")
    year_start = F.trunc(day, "year")
    return date_spine(spark, start, days).select(
        day.alias("date_sk"),
        week_start.alias("sunday_week_start_dt"),
        F.trunc(day, "month").alias("month_start_dt"),
        quarter_start.alias("quarter_start_dt"),
        year_start.alias("year_start_dt"),
        F.date_add(week_start, 6).alias("sunday_week_end_dt"),
        F.last_day(day).alias("month_end_dt"),
        F.last_day(F.add_months(quarter_start, 2)).alias("quarter_end_dt"),
        F.last_day(F.add_months(year_start, 11)).alias("year_end_dt"),
    )
