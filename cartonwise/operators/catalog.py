"""Loading the week's predicted measures into the product catalog."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cartonwise.functions.text import to_number

MEASURES = ["weight", "height", "length", "width"]
KEY = ["sku", "uom", "uom_qty"]


def catalog_update(catalog: DataFrame, upload: DataFrame) -> DataFrame:
    """Every catalog row as it stands after the upload, with ``updated``.

    A row is updated if an upload row has exactly its SKU, unit and pack quantity (NULL matches nothing);
    it takes that row's measures, missing ones included. The others keep theirs, read as numbers.
    """
    new = upload.select(*KEY, *[F.col(m).alias(f"_{m}") for m in MEASURES], F.lit(True).alias("_new"))
    updated = F.coalesce("_new", F.lit(False))
    measures = {f"catalog_{m}": F.when(updated, F.col(f"_{m}")).otherwise(to_number(F.col(f"catalog_{m}"))) for m in MEASURES}
    return catalog.join(new, KEY, "left").withColumns({**measures, "updated": updated}).select(*catalog.columns, "updated")


def unplaced_uploads(catalog: DataFrame, upload: DataFrame) -> DataFrame:
    """Upload rows that fit no catalog row."""
    return upload.join(catalog.select(*KEY), KEY, "left_anti")
