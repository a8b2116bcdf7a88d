"""Accepting a user's read-only query as job input.

Any read-only query is accepted: plain SELECT, WITH, leading comments and a
trailing semicolon. Statements that change data or tables (INSERT, WITH ...
INSERT, DROP, DELETE, CREATE, SET ...) are refused before anything runs: the
text is parsed only as the body of a subquery, which a command can never be.
"""

from __future__ import annotations

import re
from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession
from pyspark.errors import PySparkException

from tidewater.sources.tables import Tables


class NotAQuery(ValueError):
    """The statement is not a read-only query."""


# A semicolon with nothing after it but white space, comments and more semicolons.
_TRAILING = re.compile(r";(?:\s|;|--[^\n]*(?:\n|\Z)|/\*(?:(?!\*/).)*\*/)*\Z", re.DOTALL)


def register_views(tables: Tables, names: Iterable[str] | None = None) -> None:
    """Expose a store's tables to SQL as temporary views under their names."""
    for name in names if names is not None else tables.names():
        tables.read(name).createOrReplaceTempView(name)


def run_select(spark: SparkSession, query: str) -> DataFrame:
    """The result of a read-only query; refuses any other statement."""
    body = query.strip()
    if not body.strip("; \t\r\n"):
        raise NotAQuery("empty statement")
    try:
        return spark.sql(f"SELECT * FROM (\n{body}\n) AS user_query")
    except PySparkException as err:
        if "PARSE_SYNTAX_ERROR" in str(err) or "ParseException" in type(err).__name__:
            ended = _TRAILING.search(body)
            if ended:  # a complete statement, whose end the subquery can't hold
                return run_select(spark, body[:ended.start()])
            raise NotAQuery(f"not a read-only query: {query!r}") from err
        raise
