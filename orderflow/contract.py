"""The order contract: the 17 columns of an order record, their target types,
which of them are required, the text length limit and the date pattern.

Every cleaning, typing and validation step is driven by this declaration, so a
feed with another shape only needs another ``Contract``.
"""

from __future__ import annotations

from dataclasses import dataclass, field, replace

from pyspark.sql import types as T

KEY = "key"
DATE = "date"
MONEY = "money"
QUANTITY = "quantity"
TEXT = "text"


@dataclass(frozen=True)
class FieldSpec:
    name: str
    kind: str
    dtype: T.DataType
    required: bool


@dataclass(frozen=True)
class Contract:
    fields: tuple[FieldSpec, ...]
    key: str
    max_text_length: int = 150
    # Values that count as "no data" once stripped of surrounding white space
    # and lower-cased.
    placeholders: tuple[str, ...] = ("", "nan", "none")
    # Keys are a sign and digits only: '7.0' is no key.
    plain_keys: bool = False
    # Blank text is an empty value instead of a missing one.
    keep_blanks: bool = False
    # Dimensions offered by the profit reports.
    report_dimensions: tuple[str, ...] = field(default=())

    @property
    def columns(self) -> list[str]:
        return [f.name for f in self.fields]

    @property
    def required(self) -> list[str]:
        return [f.name for f in self.fields if f.required]

    @property
    def text_columns(self) -> list[str]:
        return [f.name for f in self.fields if f.kind == TEXT]

    @property
    def numeric_columns(self) -> list[str]:
        return [f.name for f in self.fields if f.kind in (KEY, MONEY, QUANTITY)]

    def spec(self, name: str) -> FieldSpec:
        for f in self.fields:
            if f.name == name:
                return f
        raise KeyError(name)

    def text_schema(self) -> T.StructType:
        return T.StructType([T.StructField(f.name, T.StringType()) for f in self.fields])

    def typed_schema(self) -> T.StructType:
        return T.StructType([T.StructField(f.name, f.dtype) for f in self.fields])


# The order record, in table order; required columns are the NOT NULL columns
# of the accepted table.
ORDER_CONTRACT = Contract(
    fields=(
        FieldSpec("OrderID", KEY, T.IntegerType(), True),
        FieldSpec("OrderDate", DATE, T.DateType(), True),
        FieldSpec("UnitCost", MONEY, T.DecimalType(18, 8), True),
        FieldSpec("Price", MONEY, T.DecimalType(12, 2), True),
        FieldSpec("OrderQty", QUANTITY, T.IntegerType(), True),
        FieldSpec("CostOfSales", MONEY, T.DecimalType(18, 8), True),
        FieldSpec("Sales", MONEY, T.DecimalType(14, 2), True),
        FieldSpec("Profit", MONEY, T.DecimalType(18, 8), True),
        FieldSpec("Channel", TEXT, T.StringType(), False),
        FieldSpec("PromotionName", TEXT, T.StringType(), False),
        FieldSpec("ProductName", TEXT, T.StringType(), True),
        FieldSpec("Manufacturer", TEXT, T.StringType(), True),
        FieldSpec("ProductSubCategory", TEXT, T.StringType(), False),
        FieldSpec("ProductCategory", TEXT, T.StringType(), False),
        FieldSpec("Region", TEXT, T.StringType(), False),
        FieldSpec("City", TEXT, T.StringType(), False),
        FieldSpec("Country", TEXT, T.StringType(), True),
    ),
    key="OrderID",
    report_dimensions=("Channel", "Manufacturer", "Region", "City", "Country"),
)

# The rules of the loader that this one replaces.
FORMER_RULES = replace(ORDER_CONTRACT, placeholders=(), plain_keys=True, keep_blanks=True)

# Bookkeeping columns carried next to the contract columns.
FILE_ID = "file_id"
LINE_NO = "line_no"
REASON = "reason"
STATUS = "status"
ARRIVAL = "_arrival"

INSERTED = "inserted"
DUPLICATE = "duplicate"
ERROR = "error"
