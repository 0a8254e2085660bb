"""Read the Parquet tables in a data folder: typed historical data and a new delivery of raw strings."""

from __future__ import annotations

from dataclasses import dataclass
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillroll.operators.cleaning import clean
from tillroll.operators.sizing import repartition_small_scan
from tillroll.sources.folders import Folder
from tillroll.specs import LINE_NO, PRODUCTS, TRANSACTIONS, USERS, TableSpec

_EXPORT_NAMES = {
    PRODUCTS: "product_export",
    TRANSACTIONS: "transaction_export",
    USERS: "user_export",
}


class ProductTexts(NamedTuple):
    """The `product_name` of each `barcode`, and the `description` of each delivered `line_no`."""

    names: DataFrame
    descriptions: DataFrame


@dataclass(frozen=True)
class DataFolder:
    """Reader for the tables at `location`, using declared schemas instead of schema inference."""

    spark: SparkSession
    location: str

    @property
    def transactions(self) -> DataFrame:
        """The stored transactions, one row per receipt line item."""
        return self.stored(TRANSACTIONS)

    @property
    def users(self) -> DataFrame:
        """The stored user accounts. May contain duplicate ids."""
        return self.stored(USERS)

    @property
    def products(self) -> DataFrame:
        """The stored product catalog. May contain duplicate barcodes."""
        return self.stored(PRODUCTS)

    @property
    def csv_lines(self) -> DataFrame:
        """Unparsed transaction files, one row per line."""
        return self._read(
            "transaction_csv_lines",
            f"{LINE_NO} bigint, file_name string, line_text string",
        )

    @property
    def conflict_labels(self) -> DataFrame:
        """Curators' accept/reject labels for conflicting rows in the product delivery."""
        return self._read("conflict_labels", f"{LINE_NO} bigint, accepted boolean")

    @property
    def product_texts(self) -> ProductTexts | None:
        """The catalog's product names and the supplier's descriptions, or None if either table is missing."""
        schemas = {
            "stored_product_names": "barcode bigint, product_name string",
            "product_descriptions": f"{LINE_NO} bigint, description string",
        }
        if not all(
            Folder(self.spark, self.location).has(f"{name}.parquet") for name in schemas
        ):
            return None
        return ProductTexts(
            *[self._read(name, schema) for name, schema in schemas.items()]
        )

    def stored(self, spec: TableSpec) -> DataFrame:
        """Read the typed snapshot of a table from before the delivery."""
        return self._read(f"stored_{spec.name}", spec.schema)

    def export(self, spec: TableSpec) -> DataFrame:
        """Read a table's raw delivery rows without repartitioning."""
        return self._read(_EXPORT_NAMES[spec], spec.delivery_schema)

    def delivery(self, spec: TableSpec) -> DataFrame:
        """Read a table's delivery rows, repartitioning small scans because cleaning costs far more than reading."""
        return repartition_small_scan(self.export(spec), F.col(LINE_NO))

    def cleaned(self, spec: TableSpec) -> DataFrame:
        """Return a table's cleaned, typed delivery rows before any reconciliation."""
        return clean(self.delivery(spec), spec)

    def _read(self, name: str, schema: str) -> DataFrame:
        return self.spark.read.schema(schema).parquet(f"{self.location}/{name}.parquet")
