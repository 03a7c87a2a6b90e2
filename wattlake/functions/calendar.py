"""Seasons, weekdays and German national holidays."""

from wattlake.functions.time import hour_of_day

SEASONS = ("winter", "spring", "summer", "autumn")

# Fixed-date national holidays as (month, day): New Year, Labour Day, Unity Day, both Christmas days.
FIXED_HOLIDAYS = ((1, 1), (5, 1), (10, 3), (12, 25), (12, 26))

# National holidays as day offsets from Easter Sunday: Good Friday, Easter Monday, Ascension, Whit Monday.
EASTER_HOLIDAY_OFFSETS = (-2, 1, 39, 50)


def season(day: str = "day") -> str:
    """Return the meteorological season (three months each, with winter starting in December)."""
    return f"elt(int(month({day}) % 12 DIV 3) + 1, {', '.join(map(repr, SEASONS))})"


def iso_weekday(day: str = "day") -> str:
    """Return the ISO weekday, from 1 (Monday) to 7 (Sunday)."""
    return f"(weekday({day}) + 1)"


def easter_sunday(year: str) -> str:
    """Compute Gregorian Easter, the first Sunday after the paschal full moon, using Gauss's algorithm."""
    century = f"({year} DIV 100)"
    cycle = f"({year} % 19)"
    moon_offset = f"((19 * {cycle} + 15 + (3 * {century} + 3) DIV 4 - (8 * {century} + 13) DIV 25) % 30)"
    full_moon = f"date_add(make_date({year}, 3, 21), int({moon_offset} - ({moon_offset} + {cycle} DIV 11) DIV 29))"
    return f"next_day({full_moon}, 'Sunday')"


def is_holiday(day: str = "day") -> str:
    """Check whether the date is a German national holiday."""
    fixed_dates = ", ".join(
        str(100 * month + day_of_month) for month, day_of_month in FIXED_HOLIDAYS
    )
    is_movable_holiday = (
        f"datediff({day}, {easter_sunday(f'year({day})')}) IN {EASTER_HOLIDAY_OFFSETS}"
    )
    return f"(100 * month({day}) + dayofmonth({day}) IN ({fixed_dates}) OR {is_movable_holiday})"


def is_working_day(day: str = "day") -> str:
    """Check whether the date is a working day: Monday to Friday, excluding holidays."""
    return f"({iso_weekday(day)} <= 5 AND NOT {is_holiday(day)})"


# Grouping keys for comparable hours, derived from the `day` and `ts` columns.
TIME_SLOT_EXPRS = (
    f"{season()} AS season",
    f"{is_working_day()} AS is_working_day",
    f"{hour_of_day()} AS hour",
)
