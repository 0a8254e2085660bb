"""Table specifications: columns, parsing rules and deduplication keys.

Cleaning, validation, reconciliation and loading are driven entirely by a `TableSpec`, so adding a
table only requires a new specification.
"""

from __future__ import annotations

from collections.abc import Callable, Mapping
from dataclasses import dataclass, replace
from functools import cached_property

from pyspark.sql import Column

from tillroll.functions import as_column, cells
from tillroll.functions.time_formats import parse_any_time

LINE_NO = "line_no"


@dataclass(frozen=True)
class CellType:
    """Rules for parsing a cell's trimmed text into a typed value.

    Attributes:
        check_type: The type name shown in validation reports.
        data_type: The Spark type of the value.
        parse: Parses the text, returning null if it is malformed.
        missing_tokens: Strings that represent a missing value.
        missing_value: A sentinel that represents a missing value after parsing.
        check: An additional validation predicate. Values that fail are reported but kept.
    """

    check_type: str = "string"
    data_type: str = "string"
    parse: Callable[[Column], Column] = as_column
    missing_tokens: tuple[str, ...] = cells.MISSING_TOKENS
    missing_value: int | None = None
    check: Callable[[Column], Column] | None = None


TEXT = CellType()
GENDER = CellType(parse=cells.fold_spellings)
RECEIPT_ID = CellType(check=lambda value: value.rlike(cells.RECEIPT_ID_PATTERN))
USER_ID = CellType(check=lambda value: value.rlike(cells.USER_ID_PATTERN))
TIME = CellType("datetime", "timestamp_ntz", cells.parse_time)
ANY_TIME = replace(TIME, parse=parse_any_time)
BARCODE = CellType("integer", "bigint", cells.parse_whole_number, missing_value=-1)
# The source writes "zero" on the duplicate of an item whose amount is missing. Parsing it as 0 would
# conflict with the duplicate that has the amount.
AMOUNT = CellType(
    "float", cells.AMOUNT_TYPE, cells.parse_amount, (*cells.MISSING_TOKENS, "zero")
)


@dataclass(frozen=True, eq=False)
class TableSpec:
    """A table's declared schema and keys.

    Attributes:
        name: The table's name in a store.
        cell_types: The cell type of each column, in delivery order.
        entity: The column that identifies the entity a row belongs to.
        duplicate_key: The columns to deduplicate on. Must include `entity`.
        item_columns: The columns that distinguish items within an entity, if it has several.
    """

    name: str
    cell_types: Mapping[str, CellType]
    entity: str
    duplicate_key: tuple[str, ...]
    item_columns: tuple[str, ...] = ()

    def __post_init__(self) -> None:
        undeclared = {*self.duplicate_key, *self.item_columns} - set(self.cell_types)
        if undeclared:
            raise ValueError(
                f"The keys of {self.name} use undeclared columns: {sorted(undeclared)}"
            )
        if self.entity not in self.duplicate_key:
            raise ValueError(
                f"The duplicate key of {self.name} must include {self.entity}"
            )

    @property
    def columns(self) -> list[str]:
        """The column names in delivery order."""
        return list(self.cell_types)

    @property
    def time_columns(self) -> list[str]:
        """The names of the timestamp columns."""
        return [
            name
            for name, cell_type in self.cell_types.items()
            if cell_type.data_type == TIME.data_type
        ]

    @property
    def item_key(self) -> list[str]:
        """The columns that identify one item."""
        return [self.entity, *self.item_columns]

    @property
    def schema(self) -> str:
        """The DDL schema of the typed table."""
        return ", ".join(
            f"`{name}` {cell_type.data_type}"
            for name, cell_type in self.cell_types.items()
        )

    @property
    def text_schema(self) -> str:
        """The DDL schema with every column typed as a string."""
        return ", ".join(f"`{name}` string" for name in self.cell_types)

    @property
    def delivery_schema(self) -> str:
        """The DDL schema of a raw delivery: a unique line number followed by the string columns."""
        return f"{LINE_NO} bigint, {self.text_schema}"

    @cached_property
    def rescuing_dates(self) -> TableSpec:
        """A copy of this spec that also parses timestamps that are not ISO 8601, such as `7/4/2024`."""
        cell_types = {
            name: ANY_TIME if cell_type is TIME else cell_type
            for name, cell_type in self.cell_types.items()
        }
        return replace(self, cell_types=cell_types)


PRODUCTS = TableSpec(
    name="products",
    cell_types={
        "category_1": TEXT,
        "category_2": TEXT,
        "category_3": TEXT,
        "category_4": TEXT,
        "manufacturer": TEXT,
        "brand": TEXT,
        "barcode": BARCODE,
    },
    entity="barcode",
    duplicate_key=("barcode",),
)

TRANSACTIONS = TableSpec(
    name="transactions",
    cell_types={
        "receipt_id": RECEIPT_ID,
        "purchase_date": TIME,
        "scan_date": TIME,
        "store_name": TEXT,
        "user_id": USER_ID,
        "barcode": BARCODE,
        "final_quantity": AMOUNT,
        "final_sale": AMOUNT,
    },
    entity="receipt_id",
    duplicate_key=("receipt_id", "purchase_date", "scan_date", "store_name", "user_id"),
    item_columns=("barcode",),
)

USERS = TableSpec(
    name="users",
    cell_types={
        "id": USER_ID,
        "created_date": TIME,
        "birth_date": TIME,
        "state": TEXT,
        "language": TEXT,
        "gender": GENDER,
    },
    entity="id",
    duplicate_key=("id", "created_date"),
)

TABLES = (PRODUCTS, TRANSACTIONS, USERS)
