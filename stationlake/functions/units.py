"""User-defined column mappings and unit conversions for non-standard sources."""

from __future__ import annotations

from collections.abc import Mapping
from dataclasses import dataclass, field

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


@dataclass(frozen=True)
class Conversion:
    """A conversion to the unit ``to``: add ``plus``, then multiply by ``times``."""

    to: str
    plus: float = 0.0
    times: float = 1.0


# Conversions from US customary units to the metric units used by the stores.
TO_METRIC = {
    "Fahrenheit": Conversion("Celsius", plus=-32, times=5 / 9),
    "Inches": Conversion("Millimeters", times=25.4),
    "Miles/hour": Conversion("m/s", times=0.44704),
}


@dataclass(frozen=True)
class Mappings:
    """Target ``names`` by source column and conversions by source unit. Keys must match exactly."""

    names: Mapping[str, str] = field(default_factory=dict)
    units: Mapping[str, Conversion] = field(default_factory=dict)

    def name(self, source: Column) -> Column:
        """Return the target name for a source column, or the original name if it is unmapped."""
        return F.coalesce(
            *(F.when(source == old, new) for old, new in self.names.items()), source
        )

    def unit(self, source: Column) -> Column:
        """Return the target unit for a source unit, or the original unit if it is unmapped."""
        return F.coalesce(
            *(
                F.when(source == old, conversion.to)
                for old, conversion in self.units.items()
            ),
            source,
        )

    def value(self, number: Column, unit: Column) -> Column:
        """Convert a number from its source unit; an unmapped or null unit leaves it unchanged."""
        conversions = self.units.items()
        return F.coalesce(
            *(
                F.when(unit == old, (number + conversion.plus) * conversion.times)
                for old, conversion in conversions
            ),
            number,
        )

    def apply(self, df: DataFrame, units: Mapping[str, str]) -> DataFrame:
        """Convert columns from their source ``units``, then rename them."""
        converted = {
            name: self.value(df[name], F.lit(unit)) for name, unit in units.items()
        }
        return df.withColumns(converted).withColumnsRenamed(dict(self.names))
