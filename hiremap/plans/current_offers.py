"""The current offers: one row per offer id, whatever the order of the loads.

Both ways of keeping them store the winning raw row of every offer (the cleaned id plus
the raw columns), so that any later load can apply the same choice again: the latest
``run_date``, then the latest ``date_creation`` (nulls last), then the smallest
remaining raw columns. Because the choice depends only on the rows, loading runs in
any order, twice, or all at once gives the same offers.

``upsert_offers`` merges a load into a catalog table and rebuilds that table, which suits
large and rare loads. For frequent small ones, ``streaming.offers.maintain_current_offers``
keeps the rows in the state of a stream and changes only those that a load touches.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from hiremap.plans.staging import (
    STAGE_OFFER_COLUMNS,
    keyed_offers,
    offer_core_columns,
    pick_offer_rows,
)
from hiremap.sinks.tables import Warehouse


def current_offer_view(state: DataFrame) -> DataFrame:
    """Staged columns of the current offers plus the run that last wrote each row."""
    cols = offer_core_columns(state)
    return state.select(*cols, F.col("run_date")).select(*STAGE_OFFER_COLUMNS, "run_date")


def upsert_offers(warehouse: Warehouse, name: str, incoming_raw: DataFrame) -> DataFrame:
    """Load one or more runs into the table ``staging.<name>`` and return its staged view.

    Loading the same rows again writes the same rows again, so a rerun changes nothing.
    """
    rows = keyed_offers(incoming_raw)
    current = warehouse.stored_rows("staging", name)
    if current is not None:
        rows = current.unionByName(rows)
    return current_offer_view(warehouse.write_table(pick_offer_rows(rows), "staging", name))
