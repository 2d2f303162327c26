"""Table definitions: columns, types, keys and the constraints enforced at load time.

Parquet does not enforce these constraints. Loads and checks both read them from this module, so
each is defined once.
"""

from __future__ import annotations

from dataclasses import dataclass, replace

PRICE_RULE = "price > 0 AND price < 10000000"
DISCOUNT_RULE = "discount >= 0 AND discount <= 100"

# Codec for writes that contain rejected rows as JSON, which Spark's default codec compresses poorly.
_RECORD_CODEC = "zstd"


@dataclass(frozen=True)
class Field:
    """A column definition. `check` is a SQL predicate; `parent` is the table a foreign key references."""

    name: str
    type: str
    required: bool = True
    max_length: int | None = None
    default: int | str | None = None
    check: str | None = None
    parent: Table | None = None


@dataclass(frozen=True)
class Table:
    """A table definition. The first field is the id column; `natural_key` identifies duplicates.

    A table without fields, such as a report, takes its schema from the data written to it.
    `sql_name` is the table's qualified catalog name. The `lineage` columns record each row's
    source, if known; they are stored with the table but only read on request.
    Files are sorted by the `sorted_by` column, so filters on it benefit from data skipping.
    `compression` overrides the session's Parquet codec.
    """

    name: str
    fields: tuple[Field, ...] = ()
    natural_key: tuple[str, ...] = ()
    sql_name: str | None = None
    lineage: tuple[Field, ...] = ()
    sorted_by: str | None = None
    compression: str | None = None

    @property
    def aliases(self) -> Table:
        """The alias table, which maps natural keys retired by repairs to the surviving row's id."""
        keys = (self.id_column, *self.natural_key) if self.fields else ()
        return Table(
            f"{self.name}_aliases",
            tuple(field for field in self.fields if field.name in keys),
        )

    @property
    def with_lineage(self) -> Table:
        return replace(self, fields=self.fields + self.lineage, lineage=())

    @property
    def id_column(self) -> str:
        return self.fields[0].name

    @property
    def columns(self) -> list[str]:
        return [field.name for field in self.fields]

    @property
    def ddl(self) -> str:
        return ", ".join(f"`{field.name}` {field.type}" for field in self.fields)

    def field(self, name: str) -> Field:
        return self.fields[self.columns.index(name)]


# The landing table and its input feeds.

# A row's source feed line, plus the stream and micro-batch if it was ingested by streaming.
_LINEAGE_FIELDS = (
    Field("line_id", "bigint", required=False),
    Field("stream", "string", required=False),
    Field("stream_batch", "bigint", required=False),
)

RAW_SALES = Table(
    "raw_sales",
    (
        Field("id", "bigint"),
        Field("auto", "string"),
        Field("gasoline_consumption", "decimal(4,1)", required=False),
        Field("price", "decimal(10,2)"),
        Field("date", "date"),
        Field("person_name", "string"),
        Field("phone", "string"),
        Field("discount", "decimal(3,1)", default=0),
        Field("brand_origin", "string", required=False),
    ),
    natural_key=("id",),
    sql_name="raw_data.sales",
    lineage=_LINEAGE_FIELDS,
    sorted_by="id",
)

SALE_FEED = Table(
    "sale_feed",
    (
        Field("line_id", "bigint"),
        Field("batch_id", "bigint"),
        Field("received_at", "timestamp_ntz"),
        *RAW_SALES.fields,
    ),
)

# Corrections that senders submitted later for individual feed lines. Null means no change to a column.
SALE_FIXES = Table(
    "sale_fixes",
    (
        Field("fix_id", "bigint"),
        Field("line_id", "bigint"),
        *(replace(field, required=False, default=None) for field in RAW_SALES.fields),
    ),
)

SALE_TEXTS = Table(
    "sale_texts",
    (
        Field("line_no", "bigint"),
        *(Field(name, "string", required=False) for name in RAW_SALES.columns),
    ),
)

# Manually maintained lookup lists of allowed values.

_LIST_ENTRY_FIELDS = (Field("entry_no", "bigint"), Field("name", "string"))

COUNTRY_LIST = Table("country_list", _LIST_ENTRY_FIELDS)
COLOR_LIST = Table("color_list", _LIST_ENTRY_FIELDS)
BRAND_LIST = Table("brand_list", (*_LIST_ENTRY_FIELDS, Field("country", "string")))

LOOKUP_LISTS = (COUNTRY_LIST, COLOR_LIST, BRAND_LIST)

# The normalized warehouse.

_CREATED_AT = Field("created_at", "timestamp_ntz", required=False)

COUNTRIES = Table(
    "shop_countries",
    (
        Field("country_id", "bigint"),
        Field("name", "string", max_length=50),
        _CREATED_AT,
    ),
    natural_key=("name",),
    sql_name="car_shop.countries",
)

BRANDS = Table(
    "shop_brands",
    (
        Field("brand_id", "bigint"),
        Field("name", "string", max_length=50),
        Field("country_id", "bigint", parent=COUNTRIES),
        _CREATED_AT,
    ),
    natural_key=("name",),
    sql_name="car_shop.brands",
)

MODELS = Table(
    "shop_models",
    (
        Field("model_id", "bigint"),
        Field("brand_id", "bigint", parent=BRANDS),
        Field("model_name", "string", max_length=100),
        Field("gasoline_consumption", "decimal(4,1)", required=False),
        _CREATED_AT,
    ),
    natural_key=("brand_id", "model_name"),
    sql_name="car_shop.car_models",
)

COLORS = Table(
    "shop_colors",
    (Field("color_id", "bigint"), Field("name", "string", max_length=30), _CREATED_AT),
    natural_key=("name",),
    sql_name="car_shop.colors",
)

CUSTOMERS = Table(
    "shop_customers",
    (
        Field("customer_id", "bigint"),
        Field("person_name", "string", max_length=100),
        Field("phone", "string", max_length=50),
        _CREATED_AT,
    ),
    natural_key=("phone",),
    sql_name="car_shop.customers",
)

FACTS = Table(
    "shop_sales",
    (
        Field("sale_id", "bigint"),
        Field("customer_id", "bigint", parent=CUSTOMERS),
        Field("model_id", "bigint", parent=MODELS),
        Field("color_id", "bigint", parent=COLORS),
        Field("price", "decimal(10,2)", check=PRICE_RULE),
        Field("sale_date", "date"),
        Field("discount", "decimal(3,1)", default=0, check=DISCOUNT_RULE),
        _CREATED_AT,
    ),
    sql_name="car_shop.sales",
    lineage=(Field("id", "bigint", required=False), *_LINEAGE_FIELDS),
    compression=_RECORD_CODEC,
)

DIMENSIONS = (COUNTRIES, BRANDS, MODELS, COLORS, CUSTOMERS)
SHOP_TABLES = (*DIMENSIONS, FACTS)
STORED_TABLES = (RAW_SALES, *SHOP_TABLES)

# Input rows that were not loaded. Each entry holds the target table, the input row id, the
# status ('rejected' or 'unmatched'), the reason, the original row as JSON, and a hash of these
# values.
QUARANTINE = Table(
    "set_aside_rows",
    (
        Field("row_id", "bigint", required=False),
        Field("table_name", "string"),
        Field("status", "string"),
        Field("reason", "string"),
        Field("record", "string"),
        Field("fingerprint", "binary"),
        _CREATED_AT,
    ),
    natural_key=("fingerprint",),
    compression=_RECORD_CODEC,
)

# Former quarantine entries whose row was later loaded or failed for a different reason.
RESOLVED_ROWS = Table(
    "resolved_rows",
    (*QUARANTINE.fields, Field("resolved_at", "timestamp_ntz")),
    compression=_RECORD_CODEC,
)
