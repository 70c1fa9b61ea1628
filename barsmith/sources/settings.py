"""Manually maintained YAML settings for instruments, vendor priority and the lookback period."""

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

from barsmith.functions.dates import DEFAULT_LOOKBACK_YEARS
from barsmith.schemas import REGISTRY
from barsmith.sources.paths import StoragePath
from barsmith.sources.tables import create_dataframe
from barsmith.vendors import DEFAULT_PRIORITY

try:
    import yaml
except ImportError:
    yaml = None


@dataclass(frozen=True)
class Settings:
    """Parsed settings, with defaults for omitted keys."""

    instruments: tuple[dict[str, str], ...] = ()
    priority: tuple[str, ...] = DEFAULT_PRIORITY
    lookback_years: int = DEFAULT_LOOKBACK_YEARS

    def registry(self, spark: SparkSession) -> DataFrame:
        """Return the configured instruments as a registry DataFrame."""
        rows = (
            [entry.get(key) or None for key in REGISTRY.columns]
            for entry in self.instruments
        )
        return create_dataframe(spark, REGISTRY, rows)


def load_settings(spark: SparkSession, path: str) -> Settings:
    """Load ``instruments``, ``source_priority`` and ``lookback_years`` from a YAML file."""
    if yaml is None:
        raise ImportError("reading a settings file needs PyYAML")

    class TextLoader(yaml.SafeLoader):
        """YAML loader that preserves symbols such as 0005, 1.10 and ON as strings."""

    for scalar_type in ("bool", "int", "float", "timestamp"):
        TextLoader.add_constructor(
            f"tag:yaml.org,2002:{scalar_type}", TextLoader.construct_scalar
        )

    config = yaml.load(StoragePath(spark, path).read_text(), TextLoader) or {}
    instruments = tuple(config.get("instruments") or ())
    if not all(entry.get("instrument_id") for entry in instruments):
        raise ValueError(f"{path}: every instrument needs an instrument_id")
    return Settings(
        instruments,
        tuple(config.get("source_priority") or DEFAULT_PRIORITY),
        int(config.get("lookback_years") or DEFAULT_LOOKBACK_YEARS),
    )
