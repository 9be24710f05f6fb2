"""Strict parsing of strings into their declared types. Invalid input yields null.

Spark's casts are too lenient for ingestion (' 5', '+5', 'yes', '2019-1-5x'), so a regex validates the
format and the cast only validates the range and that a date exists.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F

DIGITS = r"-?[0-9]+"
YEAR = r"(?!0000)[0-9]{4}"
DAY = rf"{YEAR}-[0-9]{{2}}-[0-9]{{2}}"
TIME_OF_DAY = r" (?:[01][0-9]|2[0-3]):[0-5][0-9]:[0-5][0-9]"

# Serial numbers for 9999-12-31, Excel's maximum date, in the 1900 and 1904 date systems.
MAX_SERIAL_DATE_1900 = 2_958_465
MAX_SERIAL_DATE_1904 = 2_957_003
# Excel's leap year bug: the 1900 date system assigns this serial number to the nonexistent 1900-02-29.
EXCEL_1900_LEAP_DAY_SERIAL = 60


def convert(
    text: Column, sql_type: str, pattern: str, ignored_suffix: str = ""
) -> Column:
    """Cast ``text`` if it fully matches ``pattern``, discarding an optional suffix matching ``ignored_suffix``."""
    return F.regexp_substr(
        text, F.lit(rf"\A(?:{pattern})(?=(?:{ignored_suffix})?\z)")
    ).try_cast(sql_type)


def parse_integer(text: Column) -> Column:
    """Parse a bigint, also accepting the '5.0' format written by spreadsheets and DataFrames."""
    return convert(text, "bigint", DIGITS, r"\.0")


def parse_day(text: Column) -> Column:
    """Parse a valid YYYY-MM-DD date, discarding an optional time component."""
    return convert(text, "date", DAY, TIME_OF_DAY)


def parse_release_date(text: Column) -> Column:
    """Parse a valid YYYY-MM-DD, YYYY-MM or YYYY date. A missing month or day defaults to 1."""
    return convert(text, "date", rf"{YEAR}(?:-[0-9]{{2}}){{0,2}}")


def parse_boolean(text: Column) -> Column:
    """Parse 'true' or 'false', ignoring case."""
    return convert(text, "boolean", "(?i:true|false)")


def parse_serial_date(serial_text: Column, is_1904_system: Column) -> Column:
    """Convert an Excel serial number to a date, discarding the fractional time component."""
    serial = serial_text.try_cast("double")
    days = F.when(serial >= 0, serial.try_cast("int"))

    def add_days_to_epoch(epoch: str) -> Column:
        return F.date_add(F.lit(epoch), days)

    return (
        F.when(
            is_1904_system,
            F.when(days <= MAX_SERIAL_DATE_1904, add_days_to_epoch("1904-01-01")),
        )
        .when(
            days.between(EXCEL_1900_LEAP_DAY_SERIAL + 1, MAX_SERIAL_DATE_1900),
            add_days_to_epoch("1899-12-30"),
        )
        .when(
            days.between(1, EXCEL_1900_LEAP_DAY_SERIAL - 1),
            add_days_to_epoch("1899-12-31"),
        )
    )


def evaluate_once(expr: Column) -> Column:
    """Wrap ``expr`` in a generator so it is evaluated only once per row.

    Catalyst inlines an expression into every filter that references it, which would parse a file several
    times. It cannot push those filters below the generator.
    """
    return F.explode(F.array(expr))
