"""Flattening nested records into flat snake_case columns.

API payloads arrive as nested camelCase records (``lieuTravail.codePostal``); the raw
layer stores flat snake_case columns (``lieu_travail_code_postal``). The select list
is built from the schema, so a single projection flattens every level and Spark
prunes the nested fields nobody reads.
"""

from __future__ import annotations

import re

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

_WORD_BOUNDARY = re.compile(r"(?<=[a-z0-9])(?=[A-Z])|(?<=[A-Z])(?=[A-Z][a-z])")


def snake_case(name: str) -> str:
    """``codePostal`` -> ``code_postal``; ``codeROME`` -> ``code_rome``; ``HTTPCode`` -> ``http_code``."""
    return _WORD_BOUNDARY.sub("_", name).replace("-", "_").lower()


def _leaves(schema: StructType, path: tuple[str, ...] = ()) -> list[tuple[str, ...]]:
    out: list[tuple[str, ...]] = []
    for field in schema.fields:
        p = (*path, field.name)
        if isinstance(field.dataType, StructType):
            out.extend(_leaves(field.dataType, p))
        else:
            out.append(p)
    return out


def rename_snake_case(df: DataFrame) -> DataFrame:
    """Every non-struct leaf as a top-level column named by its snake_case path.

    Struct fields are joined with ``_`` (``entreprise.siret`` -> ``entreprise_siret``);
    arrays and maps are kept as values. A null struct gives nulls in its leaves.
    Raises when two leaves map to the same name.
    """
    cols: list[Column] = []
    seen: dict[str, str] = {}
    for path in _leaves(df.schema):
        name = "_".join(snake_case(p) for p in path)
        dotted = ".".join(path)
        if name in seen:
            raise ValueError(f"{dotted!r} and {seen[name]!r} both flatten to {name!r}")
        seen[name] = dotted
        ref = F.col(path[0])
        for part in path[1:]:
            ref = ref.getField(part)
        cols.append(ref.alias(name))
    return df.select(*cols)
