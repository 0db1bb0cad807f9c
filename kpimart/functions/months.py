"""Month header parsing and calendar arithmetic."""

import re

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    date_format,
    find_in_set,
    floor,
    format_string,
    lit,
    lower,
    make_date,
    month,
    replace,
    substring,
    substring_index,
    translate,
    when,
)

from kpimart.functions.text import WHITE_SPACE, strip_whitespace
from kpimart.preset import TELECOM, Preset

_WHITESPACE_PATTERN = f"[{WHITE_SPACE}]*+"
_SHORT_YEAR_PATTERN = f"{_WHITESPACE_PATTERN}[0-9]{{2}}{_WHITESPACE_PATTERN}"
_YEAR_MONTH_PATTERN = r"^(?!0000)[0-9]{4}-(?:0?[1-9]|1[0-2])\z"


def _build_month_pattern(preset: Preset) -> str:
    return "(?:" + "|".join(map(re.escape, preset.month_names)) + ")"


def _compact_label(label: Column, preset: Preset) -> Column:
    """Lowercase the month name and remove dots and whitespace, e.g. ``" Fev. / 15"`` to ``"fev/15"``."""
    letters = "".join(sorted(set("".join(preset.month_names))))
    return translate(label, letters.upper() + "." + WHITE_SPACE, letters)


def _parse_compact_month(label: Column, preset: Preset) -> Column:
    return find_in_set(
        substring_index(label, "/", 1), lit(",".join(preset.month_names))
    )


def _parse_compact_period(label: Column, preset: Preset) -> Column:
    return make_date(
        2000 + substring(label, -2, 2).cast("int"),
        _parse_compact_month(label, preset),
        lit(1),
    )


def _is_abbreviated_month(label: Column, year_pattern: str, preset: Preset) -> Column:
    month_pattern = re.sub(
        r"\w",
        lambda match: f"[{match[0]}{match[0].upper()}]",
        _build_month_pattern(preset),
    )
    return replace(label, lit(".")).rlike(
        rf"^{_WHITESPACE_PATTERN}{month_pattern}{_WHITESPACE_PATTERN}/{year_pattern}\z"
    )


def parse_period(label: Column, label_type: Column, preset: Preset = TELECOM) -> Column:
    """Parse a header into the first day of its month, or null if it is not a valid month.

    Accepts dates and strings like ``2015-02`` or ``fev/15``. The last format is case-insensitive and
    allows dots, as well as whitespace around the month and year.
    """
    parsed_text = (
        when(
            label.rlike(rf"^{_build_month_pattern(preset)}/[0-9]{{2}}\z"),
            _parse_compact_period(label, preset),
        )
        .when(label.rlike(_YEAR_MONTH_PATTERN), label.try_cast("date"))
        .when(
            _is_abbreviated_month(label, _SHORT_YEAR_PATTERN, preset),
            _parse_compact_period(_compact_label(label, preset), preset),
        )
    )
    return when(label_type == "text", parsed_text).when(
        label_type == "date", substring(label, 1, 7).try_cast("date")
    )


def normalise_label(
    label: Column, label_type: Column, preset: Preset = TELECOM
) -> Column:
    """Format a header as year-month if it is a date or starts like ``Fev./``; otherwise leave it unchanged.

    The century is always prepended, so ``fev/2015`` becomes ``202015-02``, which is not a valid month.
    """
    year = strip_whitespace(replace(substring_index(label, "/", -1), lit(".")))
    # Skip lowercasing for numeric years because Spark takes seconds to load its case mapping tables.
    year = when(year.rlike("[^0-9]"), lower(year)).otherwise(year)
    year_month = format_string(
        "20%s-%02d", year, _parse_compact_month(_compact_label(label, preset), preset)
    )
    return (
        when(label_type == "date", substring(label, 1, 7))
        .when(
            (label_type == "text") & _is_abbreviated_month(label, "[^/]*+", preset),
            year_month,
        )
        .otherwise(label)
    )


def format_period(period: Column) -> Column:
    """Format a period as ``yyyy-MM``."""
    return date_format(period, "yyyy-MM")


def period_to_month_index(period: Column) -> Column:
    """Return the number of months since January of year 0, so consecutive months differ by one."""
    return F.year(period) * 12 + month(period) - 1


def month_index_to_period(month_index: Column) -> Column:
    """Convert a month index to a period. This is the inverse of ``period_to_month_index``."""
    return make_date(floor(month_index / 12), month_index % 12 + 1, lit(1))
