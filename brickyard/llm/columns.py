"""Run an operator beside columns that it does not know."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, functions as F


def keep_columns(documents: DataFrame, operator: Callable[[DataFrame], DataFrame], used: tuple[str, ...]) -> DataFrame:
    """Apply ``operator`` and return exactly the columns of ``documents``.

    All columns but those ``used`` get other names meanwhile, so the operator's own columns
    cannot replace one of them.
    """
    aside = {c: f"__aside_{c}" for c in documents.columns if c not in used}
    result = operator(documents.withColumnsRenamed(aside))
    return result.select(*[F.col(f"`{aside.get(c, c)}`").alias(c) for c in documents.columns])
