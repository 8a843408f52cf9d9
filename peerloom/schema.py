"""Schemas for the school's ten stored tables and three feeds: columns, keys and allowed states.

Readers, the CSV format and the constraint checks are all derived from these declarations.
"""

from dataclasses import dataclass, replace

from pyspark.sql.types import (
    DateType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
)

# Allowed states for reviews and automated tests, and for campus gate events.
CHECK_STATES = ("Start", "Success", "Failure")
ENTRY = 1
EXIT = 2

# Time of day is stored as microseconds since midnight, without a time zone.
_SPARK_TYPES = {
    "string": StringType(),
    "int": IntegerType(),
    "bigint": LongType(),
    "date": DateType(),
    "time": LongType(),
}


@dataclass(frozen=True)
class Field:
    """A column definition. `parent` is the table a foreign key references; `allowed` lists valid values."""

    name: str
    kind: str
    parent: str | None = None
    allowed: tuple = ()
    required: bool = True
    widened_to: str | None = None

    @property
    def data_type(self):
        return _SPARK_TYPES[self.widened_to or self.kind]

    @property
    def header(self) -> str:
        """The column's name in CSV files."""
        return "time" if self.kind == "time" else self.name


@dataclass(frozen=True)
class Table:
    """A table definition whose first column is the primary key."""

    name: str
    fields: tuple[Field, ...]

    @property
    def key(self) -> str:
        return self.fields[0].name

    @property
    def columns(self) -> list[str]:
        return [field.name for field in self.fields]

    @property
    def schema(self) -> StructType:
        return StructType(
            [StructField(field.name, field.data_type) for field in self.fields]
        )

    def at_stored_width(self) -> "Table":
        """Return a copy using the widened storage types, since backup values may exceed the input types."""
        return replace(
            self,
            fields=tuple(
                replace(field, kind=field.widened_to or field.kind)
                for field in self.fields
            ),
        )


def _declare_tables(**tables: list[Field]) -> dict[str, Table]:
    return {name: Table(name, tuple(fields)) for name, fields in tables.items()}


_ID = Field("id", "bigint")
_CHECK = Field("check_id", "bigint", parent="checks")
_DATE = Field("date", "date")
_TIME = Field("time_us", "time")
_CHECK_STATE = Field("state", "string", allowed=CHECK_STATES)


def _peer_field(name: str) -> Field:
    return Field(name, "string", parent="peers")


# Dependency order: parent tables precede the tables that reference them.
STORED_TABLES = _declare_tables(
    peers=[Field("nickname", "string"), Field("birthday", "date")],
    tasks=[
        Field("title", "string"),
        Field("parent_task", "string", parent="tasks", required=False),
        Field("max_xp", "int"),
    ],
    checks=[_ID, _peer_field("peer"), Field("task", "string", parent="tasks"), _DATE],
    p2p=[_ID, _CHECK, _peer_field("checking_peer"), _CHECK_STATE, _TIME],
    verter=[_ID, _CHECK, _CHECK_STATE, _TIME],
    xp=[_ID, _CHECK, Field("xp_amount", "int")],
    transferred_points=[
        _ID,
        _peer_field("checking_peer"),
        _peer_field("checked_peer"),
        # Incoming amounts are 32-bit integers, but lifetime totals can exceed that range.
        Field("points_amount", "int", widened_to="bigint"),
    ],
    friends=[_ID, _peer_field("peer_1"), _peer_field("peer_2")],
    recommendations=[_ID, _peer_field("peer"), _peer_field("recommended_peer")],
    time_tracking=[
        _ID,
        _peer_field("peer"),
        _DATE,
        _TIME,
        Field("state", "int", allowed=(ENTRY, EXIT)),
    ],
)

# A dump merges all ten tables' columns by name. Alias the integer `state` to avoid a clash with the string one.
DUMP_COLUMN_ALIASES = {("time_tracking", "state"): "gate_state"}


def _build_dump_fields() -> list[Field]:
    fields = {
        DUMP_COLUMN_ALIASES.get((name, field.name), field.name): field
        for name, table in STORED_TABLES.items()
        for field in table.fields
    }
    return [
        Field(name, field.kind, required=False, widened_to=field.widened_to)
        for name, field in fields.items()
    ]


FEED_TABLES = _declare_tables(
    check_calls=[
        Field("seq", "bigint"),
        Field("kind", "string"),
        _DATE,
        Field("peer", "string", required=False),
        Field("checking_peer", "string", required=False),
        Field("task", "string", required=False),
        Field("state", "string", required=False),
        Field("time_us", "time", required=False),
        Field("check_id", "bigint", required=False),
        Field("xp_amount", "int", required=False),
    ],
    import_lines=[
        Field("line_id", "bigint"),
        Field("file_name", "string"),
        Field("table_name", "string"),
        Field("sep", "string"),
        Field("line_no", "bigint"),
        Field("line", "string", required=False),
    ],
    legacy_rows=[
        Field("row_id", "bigint"),
        Field("table_name", "string"),
        *_build_dump_fields(),
    ],
)

ALL_TABLES = STORED_TABLES | FEED_TABLES


def get_stored_table(name: str) -> Table:
    """Look up a stored table by a user-supplied name, raising `ValueError` if it is unknown."""
    if name not in STORED_TABLES:
        raise ValueError(
            f"Unknown table {name!r}; choose one of {', '.join(STORED_TABLES)}"
        )
    return STORED_TABLES[name]
