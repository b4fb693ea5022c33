"""Landing offers with every field that their pages hold, also those that no schema names.

One pass over the page bodies lists each path found in any offer, with its types and how often it is
filled. A second one lands the offers with a text column for each field, and sets aside the pages that
are not valid JSON.
"""

from __future__ import annotations

import json
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

_FLUSH = 100_000  # paths that a task sums up before it passes them on
_TYPES = {dict: "object", list: "array", str: "string", bool: "boolean", int: "number", float: "number", type(None): "null"}


def _refuse(constant: str) -> None:
    raise ValueError(f"{constant} is not JSON")


def offers_of(body: str | None) -> list[dict] | None:
    """The objects in ``resultats``; None if the body is not valid JSON."""
    try:
        page = json.loads(body or "", parse_constant=_refuse)
    except (ValueError, RecursionError):
        return None
    found = page.get("resultats") if isinstance(page, dict) else None
    return [o for o in found if isinstance(o, dict)] if isinstance(found, list) else []


def paths_of(offer: dict) -> dict[tuple[str, ...], set[str]]:
    """Every path of an offer, as names from the offer down, with its types; ``[]`` stands for an array's elements."""
    found: dict[tuple[str, ...], set[str]] = {}
    left = [((name,), value) for name, value in offer.items()]
    while left:
        path, value = left.pop()
        found.setdefault(path, set()).add(_TYPES[type(value)])
        if isinstance(value, dict):
            left += [((*path, name), inner) for name, inner in value.items()]
        elif isinstance(value, list):
            left += [((*path[:-1], f"{path[-1]}[]"), inner) for inner in value]
    return found


def column_name(path: Column) -> Column:
    """A path in snake_case: ``lieuTravail.codePostal`` gives ``lieu_travail_code_postal``."""
    parted = F.regexp_replace(F.replace(path, F.lit("[]"), F.lit("")), r"([\p{Ll}0-9])(\p{Lu})", "$1_$2")
    return F.lower(F.replace(parted, F.lit("."), F.lit("_")))


def page_fields(pages: DataFrame) -> DataFrame:
    """One row for each path: ``champ``, ``noms`` (its names), ``colonne``, ``types``, ``n_offres`` and ``n_remplies``."""
    names = ["noms", "types", "n_offres", "n_remplies"]
    kinds = pa.list_(pa.string()), pa.list_(pa.string()), pa.int64(), pa.int64()

    def read(found: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sums: dict[tuple[str, ...], list] = {}

        def summed() -> pa.RecordBatch:
            columns = list(sums), [sorted(s[0]) for s in sums.values()], [s[1] for s in sums.values()], [s[2] for s in sums.values()]
            return pa.RecordBatch.from_arrays([pa.array(c, k) for c, k in zip(columns, kinds, strict=True)], names)

        for batch in found:
            for body in batch.column("body"):
                for offer in offers_of(body.as_py()) or ():
                    for path, types in paths_of(offer).items():
                        own = sums.setdefault(path, [set(), 0, 0])
                        own[0] |= types
                        own[1] += 1
                        own[2] += types != {"null"}
                if len(sums) >= _FLUSH:
                    yield summed()
                    sums.clear()
        yield summed()

    parts = pages.select("body").mapInArrow(read, "noms array<string>, types array<string>, n_offres bigint, n_remplies bigint")
    fields = parts.groupBy("noms").agg(
        F.array_sort(F.array_distinct(F.flatten(F.collect_set("types")))).alias("types"),
        F.sum("n_offres").alias("n_offres"), F.sum("n_remplies").alias("n_remplies"),
    )
    path = F.array_join("noms", ".")
    return fields.select(path.alias("champ"), "noms", column_name(path).alias("colonne"), "types", "n_offres", "n_remplies")


def _json_path(names: list[str]) -> str:
    return "$" + "".join(f'["{n}"]' if "'" in n else f"['{n}']" for n in names)


def land_all_fields(pages: DataFrame, fields: DataFrame) -> tuple[DataFrame, DataFrame]:
    """The offers with a text column for each field, and the pages that are not valid JSON.

    Objects and arrays are given as JSON; fields inside arrays stay in these. Fields whose names differ only
    in how they are written share a column, which takes the first that is filled.
    """
    by_column: dict[str, list[str]] = {}
    for row in fields.select("noms", "colonne").orderBy("champ").collect():
        if not any(name.endswith("[]") for name in row["noms"]):
            by_column.setdefault(row["colonne"], []).append(_json_path(row["noms"]))
    offer = F.col("offre")
    columns = [F.coalesce(*[F.try_variant_get(offer, p, "string") for p in paths]).alias(c or "_") for c, paths in by_column.items()]
    key = F.struct("run_date", "departement", "page").alias("extrait")
    # As the only element of a list, a body with text after its end is an error too.
    listed = F.try_variant_get(F.try_parse_json(F.concat(F.lit("["), "body", F.lit("]"))), "$", "array<variant>")
    parsed = pages.select(key, F.when(F.size(listed) == 1, listed[0]).alias("page"))
    each = parsed.select("extrait", F.explode(F.try_variant_get("page", "$.resultats", "array<variant>")).alias("offre"))
    offers = each.where(F.schema_of_variant("offre").startswith("OBJECT")).select("extrait", *columns)
    return offers, parsed.where("page is null").select("extrait.*")
