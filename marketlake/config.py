"""Load a deployment's lake, source, topic and report destination settings from a TOML file.

Any string value can reference an environment variable as ``${NAME}``, which keeps credentials out of the file.
"""

import os
import re
import tomllib
from collections.abc import Callable, Mapping
from dataclasses import dataclass, field
from pathlib import Path
from typing import Any

from marketlake.plans import publish
from marketlake.plans.lake import Lake
from marketlake.schemas import BY_ENTITY
from marketlake.sources.cassandra import CassandraTable
from marketlake.sources.catalog import CatalogTable
from marketlake.sources.csv_exports import CsvFiles
from marketlake.sources.database import Database, DatabaseTable
from marketlake.sources.parquet import LandedItems, ParquetTable
from marketlake.sources.protocols import KeyedStore, Source, Topic
from marketlake.sources.topics import FolderTopic, KafkaTopic

SECTIONS = {
    "lake",
    "hive",
    "spark",
    "databases",
    "sources",
    "topic",
    "store",
    "publish",
}


class ConfigError(ValueError):
    """Raised when the configuration is incomplete or references something that does not exist."""


@dataclass(frozen=True)
class Config:
    lake: Lake
    sources: Mapping[str, Source] = field(default_factory=dict)
    topic: Topic | None = None
    store: KeyedStore | None = None
    destinations: list[publish.Destination] = field(default_factory=list)
    hive: bool = False
    spark_settings: Mapping[str, str] = field(default_factory=dict, repr=False)

    @classmethod
    def load(cls, path: str) -> "Config":
        settings = _expand_env_vars(
            tomllib.loads(Path(path).read_text(encoding="utf-8"))
        )
        if unknown_keys := sorted(settings.keys() - SECTIONS):
            raise ConfigError(f"Unknown settings: {', '.join(unknown_keys)}.")
        if "lake" not in settings:
            raise ConfigError("The setting lake is missing.")

        lake = Lake(settings["lake"])
        databases = {
            name: _make(Database, spec, name)
            for name, spec in settings.get("databases", {}).items()
        }
        topic = settings.get("topic")
        store = settings.get("store")
        return cls(
            lake=lake,
            sources={
                name: _build_source(name, spec, lake, databases)
                for name, spec in settings.get("sources", {}).items()
            },
            topic=topic
            and _build_from_spec(
                {"kafka": KafkaTopic, "folder": FolderTopic}, topic, "topic"
            ),
            store=store
            and _make(CassandraTable, {"sequence_by": "msg_offset", **store}, "store"),
            destinations=[
                _build_destination(spec, databases)
                for spec in settings.get("publish", [])
            ],
            hive=settings.get("hive", False),
            spark_settings=settings.get("spark", {}),
        )


def resolve_option(options: Mapping[str, Any], name: str | None, label: str) -> Any:
    """Return the named option, or raise a ``ConfigError`` listing the available options."""
    if name not in options:
        raise ConfigError(
            f"There is no {label} {name!r}. Known are: {', '.join(options) or 'none'}."
        )
    return options[name]


def _build_source(
    entity: str, spec: dict, lake: Lake, databases: Mapping[str, Database]
) -> Source:
    factories = {
        "parquet": ParquetTable,
        "catalog": CatalogTable,
        "cassandra": CassandraTable,
        "csv": lambda columns=BY_ENTITY.get(entity), **kwargs: CsvFiles(
            columns=columns, **kwargs
        ),
        "landing": lambda path=lake.landing(entity): LandedItems(path),
        "database": lambda database, **kwargs: DatabaseTable(
            resolve_option(databases, database, "database"), **kwargs
        ),
    }
    return _build_from_spec(factories, spec, f"source {entity}")


def _build_destination(
    spec: dict, databases: Mapping[str, Database]
) -> publish.Destination:
    factories = {
        "catalog": publish.to_catalog,
        "database": lambda database, **kwargs: publish.to_database(
            resolve_option(databases, database, "database"), **kwargs
        ),
    }
    return _build_from_spec(factories, spec, "publish")


def _build_from_spec(factories: Mapping[str, Callable], spec: dict, label: str) -> Any:
    settings = {name: value for name, value in spec.items() if name != "kind"}
    return _make(
        resolve_option(factories, spec.get("kind"), f"{label} of kind"), settings, label
    )


def _make(constructor: Callable, settings: dict, label: str) -> Any:
    try:
        return constructor(**settings)
    except TypeError as error:
        raise ConfigError(f"The settings of {label} don't fit: {error}") from error


def _expand_env_vars(value: Any) -> Any:
    if isinstance(value, dict):
        return {name: _expand_env_vars(item) for name, item in value.items()}
    if isinstance(value, list):
        return [_expand_env_vars(item) for item in value]
    return (
        re.sub(r"\$\{(\w+)\}", _resolve_env_var, value)
        if isinstance(value, str)
        else value
    )


def _resolve_env_var(match: re.Match) -> str:
    if match[1] not in os.environ:
        raise ConfigError(f"The environment variable {match[1]} is not set.")
    return os.environ[match[1]]
