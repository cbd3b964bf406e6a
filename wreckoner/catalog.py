"""Registry of queries by topic and name, used by the CLI and for listing available queries."""

from __future__ import annotations

from collections.abc import Callable
from importlib import import_module
from inspect import isfunction

from pyspark.sql import DataFrame

Query = Callable[..., DataFrame]

TOPICS = {
    "questions": "wreckoner.plans.questions.queries",
    "ingest": "wreckoner.plans.ingest.queries",
    "amendments": "wreckoner.plans.amendments.queries",
    "quality": "wreckoner.plans.quality.queries",
    "crashes": "wreckoner.plans.crashes.queries",
    "text": "wreckoner.plans.text.queries",
    "estimates": "wreckoner.plans.estimates.queries",
    "models": "wreckoner.plans.models.queries",
    "streaming": "wreckoner.streaming.queries",
    "extracts": "wreckoner.plans.extracts.queries",
}


def get_topic_queries(topic: str) -> dict[str, Query]:
    """Return the public functions of a topic's ``queries`` module, in definition order."""
    module = import_module(TOPICS[topic])
    return {
        name: member
        for name, member in vars(module).items()
        if isfunction(member)
        and member.__module__ == module.__name__
        and not name.startswith("_")
    }


def get_all_queries() -> dict[str, Query]:
    """Return all queries, keyed by name."""
    return {
        name: query
        for topic in TOPICS
        for name, query in get_topic_queries(topic).items()
    }
