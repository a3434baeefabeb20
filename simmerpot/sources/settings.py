"""Load and save the main job's settings, a JSON object such as `{"filter_ingredients": "beef"}`."""

import json
from dataclasses import dataclass

from pyspark.sql import SparkSession

from simmerpot.sources.files import is_file, read_small_file, write_small_file

TERM_FIELD = "filter_ingredients"
DEFAULT_TERM = "beef"

_MAX_BYTES = 1 << 20


class SettingsError(ValueError):
    """Raised when the settings file is missing, invalid or does not specify a search term."""


@dataclass(frozen=True)
class Settings:
    """Settings for the main job. `term` is the ingredient search term."""

    term: str = DEFAULT_TERM


def load_settings(spark: SparkSession, path: str) -> Settings:
    """Read and validate a settings file. Fields other than the search term are ignored."""
    if not is_file(spark, path):
        raise SettingsError(f"there is no settings file at {path}")
    try:
        document = json.loads(read_small_file(spark, path, _MAX_BYTES))
    except ValueError as error:
        raise SettingsError(f"cannot read {path} as JSON: {error}") from error
    if not isinstance(document, dict) or not isinstance(document.get(TERM_FIELD), str):
        raise SettingsError(
            f"{path} must hold an object whose {TERM_FIELD} is a string"
        )
    return Settings(document[TERM_FIELD])


def save_settings(spark: SparkSession, path: str, settings: Settings) -> None:
    """Write a new settings file."""
    write_small_file(spark, path, json.dumps({TERM_FIELD: settings.term}).encode())
