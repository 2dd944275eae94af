"""A deployment's settings and sources, from a TOML file such as ``examples/deployment.toml``."""

from __future__ import annotations

import os
import tomllib
from collections.abc import Mapping
from dataclasses import dataclass, field
from string import Template
from typing import Any

from forecourt.settings import (
    REGIONAL_RULES,
    STANDARD_RULES,
    CountingRules,
    Region,
    Settings,
)
from forecourt.sources.jdbc import Database, SqlTable
from forecourt.sources.tables import Location, Source
from forecourt.sources.tracker import TrackerExport


class ConfigError(ValueError):
    """Raised when the configuration file is unreadable or invalid."""


@dataclass(frozen=True)
class Deployment:
    """Deployment settings, plus named sources that can be used in place of a directory path."""

    settings: Settings = field(default_factory=Settings)
    sources: Mapping[str, Source] = field(default_factory=dict)

    def source(self, name_or_path: str) -> Source:
        return self.sources.get(name_or_path, name_or_path)


def load_deployment(path: str | os.PathLike) -> Deployment:
    """Load a config file, expanding ``${NAME}`` environment variables in database URLs and options."""
    try:
        with open(path, "rb") as file:
            return _parse_deployment(tomllib.load(file))
    except KeyError as error:
        raise ConfigError(f"{path} needs {error}, which is not defined") from error
    except (OSError, TypeError, ValueError) as error:
        raise ConfigError(f"{path}: {error}") from error


def _parse_deployment(config: dict[str, Any]) -> Deployment:
    databases = {
        name: _parse_database(**entry)
        for name, entry in config.pop("databases", {}).items()
    }
    sources = {
        name: {
            table: _parse_location(table, entry, databases)
            for table, entry in tables.items()
        }
        for name, tables in config.pop("sources", {}).items()
    }
    for name, defaults in (
        ("rules", STANDARD_RULES),
        ("regional_rules", REGIONAL_RULES),
    ):
        config[name] = CountingRules(**{**vars(defaults), **config.get(name, {})})
    if "regions" in config:
        config["regions"] = [
            _parse_region(sources, **entry) for entry in config["regions"]
        ]
    return Deployment(Settings(**config), sources)


def _parse_database(
    url: str, options: Mapping[str, Any] | None = None, **kwargs: Any
) -> Database:
    def expand_env_vars(value: Any) -> str:
        return Template(str(value)).substitute(os.environ)

    expanded_options = {
        key: expand_env_vars(value) for key, value in (options or {}).items()
    }
    return Database(expand_env_vars(url), expanded_options, **kwargs)


def _parse_location(
    table: str, entry: str | dict[str, Any], databases: Mapping[str, Database]
) -> Location:
    if isinstance(entry, str):
        return entry
    if "csv" in entry:
        return TrackerExport(entry["csv"])
    return SqlTable(
        **{"name": table, **entry, "database": databases[entry["database"]]}
    )


def _parse_region(
    sources: Mapping[str, Source], source: str | None = None, **kwargs: Any
) -> Region:
    return Region(source=sources.get(source, source), **kwargs)
