"""Strict parsing of CSV records against the stored tables' schemas.

The format: fields are split at the separator and nothing is trimmed. A field may be wrapped in
double quotes, with inner ones doubled; any other double quote is an error. An unquoted empty field
is null, while `""` is an empty string. Integers are plain decimal, dates `yyyy-MM-dd` and times
`HH:mm:ss` with up to six fractional digits.

Spark's CSV reader is more permissive than this and cannot report why a line is malformed, so
records are parsed with built-in string functions, for all tables in one pass.
"""

import re
from collections import defaultdict
from collections.abc import Callable, Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, lit, regexp_extract_all, split, when

from peerloom.schema import STORED_TABLES, Field, Table

DELIVERY_SEPARATORS = (",", ";", "|", "\t")

# For each non-string field type: the regex that a value must match, and SQL for its canonical
# form, such as 7 for 007, which is null if the value is out of range.
_KINDS = {
    "int": ("-?[0-9]+", "string(try_cast({text} AS INT))"),
    "bigint": ("-?[0-9]+", "string(try_cast({text} AS BIGINT))"),
    "date": (
        "(?!0000)[0-9]{4}-[0-9]{2}-[0-9]{2}",
        "IF(try_cast({text} AS DATE) IS NULL, NULL, {text})",
    ),
    "time": (
        r"(?:[01][0-9]|2[0-3]):[0-5][0-9]:[0-5][0-9](?:\.[0-9]{1,6})?",
        """string(bigint(substr({text}, 1, 2)) * 3600000000 + bigint(substr({text}, 4, 2)) * 60000000
                  + bigint(substr({text}, 7, 2) || rpad(substr({text}, 10), 6, '0')))""",
    ),
}


def unquote_sql(field: str) -> str:
    """Build SQL that unquotes a raw field, treating an unquoted empty field as null."""
    unescaped = f"""replace(substr({field}, 2, length({field}) - 2), '""', '"')"""
    return f"""IF(startswith({field}, '"'), {unescaped}, IF({field} = '', NULL, {field}))"""


def field_pattern(separator: str) -> str:
    """Return a regex for one raw field. It never backtracks, so long lines cannot overflow the stack."""
    return f'(?:"[^"]*+(?:""[^"]*+)*+"|[^"{re.escape(separator)}]*+)'


def record_pattern(separator: str) -> str:
    """Return a regex for a whole record with valid quoting."""
    return rf"\A{field_pattern(separator)}(?:{re.escape(separator)}{field_pattern(separator)})*+\z"


def _split_fields(separator: str) -> Column:
    """Split `line` into raw fields, or return null if its quoting is invalid."""
    field_regex = field_pattern(separator)
    separator_regex = re.escape(separator)
    line = col("line")
    return when(~line.contains('"'), split(line, separator_regex)).when(
        line.rlike(record_pattern(separator)),
        regexp_extract_all(
            F.expr("line || sep"), lit(f"({field_regex}){separator_regex}")
        ),
    )


def field_array_sql(build_expr: Callable[[int, Field], str | None]) -> str:
    """Build a SQL array with one expression per field of the row's table, skipping fields that yield none."""
    cases = []
    for name, table in STORED_TABLES.items():
        items = (
            build_expr(position, field) for position, field in enumerate(table.fields)
        )
        cases.append(f"WHEN '{name}' THEN array({', '.join(filter(None, items))})")
    return f"CASE table_name {' '.join(cases)} END"


class _FieldPosition:
    """Builds SQL to parse and validate the Nth field of a record according to its table's schema."""

    def __init__(self, index: int, tables: Sequence[Table]):
        self.raw = f"get(fields, {index})"
        self.text = f"text{index}"
        self.cell = f"cell{index}"
        self._fields = {
            table.name: table.fields[index]
            for table in tables
            if index < len(table.fields)
        }

    def canonical(self) -> str:
        """Build SQL for the value as a canonical string, or null if it is invalid for its type."""

        def canonical_sql(field: Field) -> str:
            if field.kind not in _KINDS:
                return self.text
            pattern, template = _KINDS[field.kind]
            return rf"IF({self.text} RLIKE r'\A{pattern}\z', {template.format(text=self.text)}, NULL)"

        return self._per_table(canonical_sql)

    def name_if_misfit(self) -> str:
        column_name = self._per_table(lambda field: f"'{field.name}'")
        return (
            f"IF({self.cell} IS NULL AND {self.text} IS NOT NULL, {column_name}, NULL)"
        )

    def is_missing(self) -> str:
        return self._per_table(
            lambda field: f"{self.cell} IS NULL" if field.required else "false"
        )

    def state_if_unlisted(self) -> str:
        def invalid_state_sql(field: Field) -> str:
            allowed = tuple(map(str, field.allowed))
            return (
                f"IF({self.cell} NOT IN {allowed}, {self.cell}, NULL)"
                if allowed
                else "string(NULL)"
            )

        return self._per_table(invalid_state_sql)

    def _per_table(self, build_expr: Callable[[Field], str]) -> str:
        return _case_by_table_name(
            {name: build_expr(field) for name, field in self._fields.items()}
        )


def _case_by_table_name(expressions: Mapping[str, str]) -> str:
    """Build a CASE on `table_name` in which tables with the same expression share one branch."""
    tables_by_expr = defaultdict(list)
    for name, expression in expressions.items():
        tables_by_expr[expression].append(f"'{name}'")
    cases = (
        f"WHEN table_name IN ({', '.join(names)}) THEN {expr}"
        for expr, names in tables_by_expr.items()
    )
    return f"CASE {' '.join(cases)} END"


def parse_records(
    lines: DataFrame, separators: Sequence[str] = DELIVERY_SEPARATORS
) -> DataFrame:
    """Parse the non-header lines of a DataFrame with the `import_lines` schema. See `with_parsed_fields`."""
    return with_parsed_fields(
        lines.where("line_no <> 1"), list(STORED_TABLES.values()), separators
    )


def with_parsed_fields(
    records: DataFrame, tables: Sequence[Table], separators: Sequence[str]
) -> DataFrame:
    """Parse each `line` whose `table_name` is in `tables` and whose `sep` is in `separators`.

    A malformed record gets a `reason`, plus `bad_column` for an invalid value. A well-formed one gets
    `cells`, its values as canonical strings padded with nulls, plus `unlisted_state` for a state that
    is not allowed. `fault` is 'malformed', 'null_value', 'bad_state' or null.
    """
    positions = [
        _FieldPosition(index, tables)
        for index in range(max(len(table.fields) for table in tables))
    ]
    field_count = _case_by_table_name(
        {table.name: str(len(table.fields)) for table in tables}
    )
    is_readable = col("sep").isin(*separators) & F.expr(
        f"line IS NOT NULL AND {field_count} IS NOT NULL"
    )
    fields = coalesce(
        *[when(col("sep") == sep, _split_fields(sep)) for sep in separators]
    )
    tokenized = _step(
        records.withColumns({"readable": is_readable, "fields": fields}),
        *records.columns,
        f"""CASE WHEN readable IS NOT TRUE THEN 'unreadable'
                 WHEN fields IS NULL THEN 'bad_quotes'
                 WHEN size(fields) <> {field_count} THEN 'field_count' END AS misshapen""",
        *[f"{unquote_sql(position.raw)} AS {position.text}" for position in positions],
    )
    parsed = _step(
        tokenized,
        "*",
        *[f"{position.canonical()} AS {position.cell}" for position in positions],
    )
    validated = _step(
        parsed,
        *records.columns,
        "misshapen",
        f"array({', '.join(position.cell for position in positions)}) AS cells",
        f"coalesce({', '.join(position.name_if_misfit() for position in positions)}) AS misfit",
        f"{' OR '.join(position.is_missing() for position in positions)} AS lacks_value",
        f"coalesce({', '.join(position.state_if_unlisted() for position in positions)}) AS unlisted",
    )
    is_well_formed = "misshapen IS NULL AND misfit IS NULL"
    return _step(
        validated,
        *records.columns,
        f"IF({is_well_formed}, NULL, coalesce(misshapen, 'bad_value')) AS reason",
        "IF(misshapen IS NULL, misfit, NULL) AS bad_column",
        f"IF({is_well_formed}, cells, NULL) AS cells",
        f"IF({is_well_formed}, unlisted, NULL) AS unlisted_state",
        f"""CASE WHEN NOT ({is_well_formed}) THEN 'malformed'
                 WHEN lacks_value THEN 'null_value'
                 WHEN unlisted IS NOT NULL THEN 'bad_state' END AS fault""",
    )


def _step(df: DataFrame, *columns: str) -> DataFrame:
    """Select `columns` through a single-row generator that acts as an optimisation barrier.

    This blocks predicate pushdown, which would repeat the parsing, and gives each step its own
    generated method. A single method for all steps is too long for the JVM to optimise.
    """
    return df.selectExpr(f"inline(array(struct({', '.join(columns)})))")


def get_target_tables(records: DataFrame) -> list[Table]:
    """Return the stored tables targeted by the given well-formed records."""
    table_names = {
        name for (name,) in records.select("table_name").distinct().collect()
    }
    return [table for name, table in STORED_TABLES.items() if name in table_names]


def to_typed_rows(
    records: DataFrame, table: Table, *passthrough_columns: str
) -> DataFrame:
    """Select a table's records and cast them to its schema, with `passthrough_columns` first.

    A malformed record is null in all of the table's columns.
    """
    columns = [
        f"CAST(cells[{position}] AS {field.data_type.simpleString()}) AS {field.name}"
        for position, field in enumerate(table.fields)
    ]
    return records.where(f"table_name = '{table.name}'").selectExpr(
        *passthrough_columns, *columns
    )
