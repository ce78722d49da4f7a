"""Query discovery by name for the CLI."""

import inspect
from collections.abc import Callable
from importlib import import_module

from pyspark.sql import DataFrame

TOPICS = (
    "national ingest catalog coverage editions quality service network models".split()
)


def get_topic_queries(topic: str) -> dict[str, Callable[..., DataFrame]]:
    module = import_module(f"feedloom.queries.{topic}")
    return {
        name: member
        for name, member in vars(module).items()
        if inspect.isfunction(member)
        and member.__module__ == module.__name__
        and not name.startswith("_")
    }


def get_all_queries() -> dict[str, Callable[..., DataFrame]]:
    return {
        name: query
        for topic in TOPICS
        for name, query in get_topic_queries(topic).items()
    }
