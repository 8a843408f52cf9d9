"""Data quality jobs: validate incoming records in `import_lines` and audit the stored tables."""

from pyspark.sql import DataFrame, SparkSession

from peerloom.functions.columns import union_all
from peerloom.operators import audits, calls, constraints
from peerloom.operators.merging import dumped_tables
from peerloom.sources.dataset import Dataset, Source, open_tables
from peerloom.sources.records import parse_records


def malformed_records(spark: SparkSession, source: Source) -> DataFrame:
    """Return incoming records that fail to parse against their table's schema, with the reason."""
    return constraints.malformed_records(
        parse_records(open_tables(spark, source).import_lines)
    )


def null_violations(spark: SparkSession, source: Source) -> DataFrame:
    """Return NOT NULL violations in incoming records."""
    return constraints.null_violations(
        parse_records(open_tables(spark, source).import_lines)
    )


def key_violations(spark: SparkSession, source: Source) -> DataFrame:
    """Return primary keys that would be duplicated by appending incoming records to the stored tables."""
    tables = open_tables(spark, source)
    return constraints.key_violations(tables, parse_records(tables.import_lines))


def orphan_rows(spark: SparkSession, source: Source) -> DataFrame:
    """Return stored and incoming rows whose foreign key references a missing peer, task or check."""
    tables = open_tables(spark, source)
    return constraints.orphan_rows(tables, parse_records(tables.import_lines))


def domain_violations(spark: SparkSession, source: Source) -> DataFrame:
    """Return stored and incoming rows with a state outside the allowed set."""
    tables = open_tables(spark, source)
    return constraints.domain_violations(tables, parse_records(tables.import_lines))


def constraint_violations(spark: SparkSession, source: str) -> DataFrame:
    """Return all NOT NULL, domain, primary key and foreign key violations in a dataset's ten tables.

    Violations in the stored tables have `data_set` 'stored'. A `legacy_rows` dump, if present, is
    audited separately as 'legacy', using each row's `row_id` as its `row_key`.
    """
    dataset = Dataset(spark, source)
    violations = {"stored": constraints.constraint_violations(dataset.tables())}
    if dataset.has("legacy_rows"):
        violations["legacy"] = constraints.constraint_violations(
            dumped_tables(dataset.read("legacy_rows")), "row_id"
        )
    return union_all(
        df.selectExpr(f"'{name}' AS data_set", "*") for name, df in violations.items()
    )


def validate_xp(spark: SparkSession, source: Source, coded: bool = False) -> DataFrame:
    """Revalidate each stored XP award and return the status it would get if requested now."""
    tables = open_tables(spark, source)
    return calls.validate_xp(tables.xp, calls.get_award_limits(tables), coded)


def validate_xp_coded(spark: SparkSession, source: Source) -> DataFrame:
    """Revalidate each stored XP award under the rule that accepts pending checks."""
    return validate_xp(spark, source, coded=True)


def xp_violations(spark: SparkSession, source: Source) -> DataFrame:
    """Return checks with invalid XP awards and successful checks with no award."""
    return audits.xp_violations(open_tables(spark, source))


def protocol_violations(spark: SparkSession, source: Source) -> DataFrame:
    """Return checks whose review or test is not exactly one start followed by one verdict."""
    return audits.protocol_violations(open_tables(spark, source))


def prerequisite_violations(spark: SparkSession, source: Source) -> DataFrame:
    """Return attempts made before the task's prerequisite was passed."""
    return audits.prerequisite_violations(open_tables(spark, source))


def attendance_violations(spark: SparkSession, source: Source) -> DataFrame:
    """Return the days on which a peer's entry and exit counts differ."""
    return audits.attendance_violations(open_tables(spark, source))


def ledger_reconciliation(spark: SparkSession, source: Source) -> DataFrame:
    """Return peer pairs for which the points ledger does not match the review log."""
    return audits.ledger_reconciliation(open_tables(spark, source))
