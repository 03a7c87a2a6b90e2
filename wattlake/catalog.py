"""Catalog of supported market signals and weather variables."""

from dataclasses import dataclass
from typing import NamedTuple

from pyspark.sql import DataFrame

from wattlake.functions.sql import literal, one_of

HOME_PRICE = "HOME_PRICE"
TOTAL_CONSUMPTION = "TOTAL_CONSUMPTION"
RESIDUAL_LOAD = "RESIDUAL_LOAD"
WIND_ONSHORE = "WIND_ONSHORE"
WIND_OFFSHORE = "WIND_OFFSHORE"
SOLAR = "SOLAR"

# Time resolutions published by the market source.
RESOLUTIONS = ("hour", "quarter-hour", "day", "week", "month", "year")

# Variables requested from the weather source, and the slots a site can be assigned within its area.
WEATHER_VARIABLES = (
    "wind_speed_100m",
    "wind_direction_100m",
    "shortwave_radiation",
    "cloud_cover",
    "temperature_2m",
)
SITE_SLOTS = ("wind_a", "wind_b", "solar_a", "solar_b")


class Signal(NamedTuple):
    """Metadata for one type of market series. `filter_id` is its ID in the source system."""

    filter_id: int
    signal: str
    category: str
    unit: str
    is_renewable: bool


# Placeholder that keeps SQL expressions correctly typed when the catalog is empty.
_EMPTY_SIGNAL = Signal(0, "", "", "", False)


@dataclass(frozen=True)
class Catalog:
    """Market signal definitions. This is configuration, so it does not grow with areas or history.

    Inlining it as literals instead of joining it lets signal filters be pushed down
    to the Parquet scan.
    """

    signals: tuple[Signal, ...]

    @classmethod
    def from_table(cls, table: DataFrame) -> "Catalog":
        """Load the catalog table, which may be empty."""
        return cls(
            tuple(
                sorted(Signal(*row) for row in table.select(*Signal._fields).collect())
            )
        )

    def names(self, *categories: str) -> list[str]:
        """Return the signal names in the given categories, or all names if no category is given."""
        return [
            entry.signal
            for entry in self.signals
            if not categories or entry.category in categories
        ]

    @property
    def renewables(self) -> list[str]:
        """Names of the renewable generation signals."""
        return [entry.signal for entry in self.signals if entry.is_renewable]

    def is_in(self, *categories: str) -> str:
        """Build a SQL predicate matching signals in the given categories, or any catalog signal if none are given."""
        return one_of("signal", self.names(*categories))

    @property
    def is_renewable(self) -> str:
        """SQL predicate matching rows whose `signal` is a renewable source."""
        return one_of("signal", self.renewables)

    def only(self, name: str) -> "Catalog":
        """Return a catalog containing only the named signal."""
        if name not in self.names():
            raise ValueError(f"Signal {name!r} is not in the catalog.")
        return Catalog(tuple(entry for entry in self.signals if entry.signal == name))

    def lookup(self, field: str, by: str) -> str:
        """Build a SQL expression that looks up `field` by `filter_id` or `signal`. Unknown keys yield null."""
        pairs = (
            f"{literal(getattr(entry, by))}, {literal(getattr(entry, field))}"
            for entry in self.signals
        )
        typed_null = f"IF(FALSE, {literal(getattr(_EMPTY_SIGNAL, field))}, NULL)"
        return (
            f"try_element_at(map({', '.join(pairs)}), {by})"
            if self.signals
            else typed_null
        )

    def tag(self, df: DataFrame) -> DataFrame:
        """Filter to rows whose `filter_id` is in the catalog and add `signal` and `unit` columns."""
        return df.where(
            one_of("filter_id", [entry.filter_id for entry in self.signals])
        ).selectExpr(
            "*",
            *(
                f"{self.lookup(field, by='filter_id')} AS {field}"
                for field in ("signal", "unit")
            ),
        )

    def expand(
        self, df: DataFrame, fields: tuple[str, ...] = ("filter_id", "signal", "unit")
    ) -> DataFrame:
        """Explode each row into one row per signal, adding that signal's `fields` as columns."""
        struct_exprs = (
            f"struct({', '.join(f'{literal(getattr(entry, field))} AS {field}' for field in fields)})"
            for entry in self.signals or [_EMPTY_SIGNAL]
        )
        return df.selectExpr(
            "*",
            f"inline(slice(array({', '.join(struct_exprs)}), 1, {len(self.signals)}))",
        )
