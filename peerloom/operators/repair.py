"""Repair bulk-loaded history: deduplicate rows, drop invalid tests and awards, and merge ledger rows per pair."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import coalesce

from peerloom.functions.ordered import group_total, least, look_back
from peerloom.functions.skew import join_spread
from peerloom.operators.calls import get_award_limits, validate_xp
from peerloom.operators.ledger import PAIR_KEY
from peerloom.schema import STORED_TABLES
from peerloom.sources.tables import Tables

FINDING_COLUMNS = ["action", "kept_id", "new_points"]


def plan_repair(tables: Tables) -> dict[str, DataFrame]:
    """Return the seven repairable tables with each row tagged with an `action`, null if none is needed.

    - 'invalid': a test for a check with no passed review, or an award that fails XP validation.
    - 'repeated': a duplicate of the retained row `kept_id`. The highest award per check is kept; for ties and
      other tables, the lowest id. Friendships match in either direction, and ledger rows match on their pair key.
    - 'summed': the ledger row retained for a pair with multiple rows, whose total points are in `new_points`.

    These actions preserve the set of successful checks and every peer's point balance.
    """
    passed_df = (
        tables.p2p.where("state = 'Success'")
        .selectExpr("check_id", "true AS passed")
        .distinct()
    )
    tests_df = join_spread(tables.verter, passed_df, ["check_id"], "left").selectExpr(
        "*", "passed IS NULL AS invalid"
    )
    awards_df = validate_xp(tables.xp, get_award_limits(tables)).selectExpr(
        "*", "status <> 'accepted' AS invalid", "-bigint(xp_amount) AS shortfall"
    )
    friends_df = tables.friends.selectExpr(
        "*", "least(peer_1, peer_2) AS low", "greatest(peer_1, peer_2) AS high"
    )
    dedup_keys = {
        name: STORED_TABLES[name].columns[1:]
        for name in ("p2p", "recommendations", "time_tracking")
    }
    plans = {
        name: _flag_duplicates(tables[name], key_cols)
        for name, key_cols in dedup_keys.items()
    } | {
        "verter": _flag_duplicates(
            tests_df, STORED_TABLES["verter"].columns[1:], gauge=tables.verter
        ),
        "xp": _flag_duplicates(awards_df, ["check_id", "invalid"], ["shortfall", "id"]),
        "friends": _flag_duplicates(friends_df, ["low", "high"]),
        "transferred_points": _flag_duplicates(tables.transferred_points, PAIR_KEY),
    }
    return {
        name: df.select(*STORED_TABLES[name].columns, *FINDING_COLUMNS)
        for name, df in plans.items()
    }


def apply_repair_plan(plan_df: DataFrame) -> DataFrame:
    """Return the repaired table, with invalid and duplicate rows dropped and summed points applied."""
    repaired_df = plan_df.where("action IS NULL OR action = 'summed'")
    if "points_amount" in plan_df.columns:
        repaired_df = repaired_df.withColumn(
            "points_amount", coalesce("new_points", "points_amount")
        )
    return repaired_df.drop(*FINDING_COLUMNS)


def _flag_duplicates(
    df: DataFrame,
    key_cols: list[str],
    order_cols: list[str] | None = None,
    gauge: DataFrame | None = None,
) -> DataFrame:
    """Flag all but the first row per key as duplicates. An optional `invalid` column takes precedence."""
    order_cols = order_cols or ["id"]
    aggregates = {"first": least(f"struct({', '.join(order_cols)})")}
    invalid_expr = "invalid" if "invalid" in df.columns else "false"
    new_points_expr = "bigint(NULL)"
    if "points_amount" in df.columns:
        aggregates |= {
            "members": group_total("1"),
            "points": group_total("points_amount"),
        }
        new_points_expr = "IF(first IS NULL AND members > 1, points, NULL)"
    return look_back(
        df, key_cols, order_cols, df if gauge is None else gauge, **aggregates
    ).selectExpr(
        "*",
        f"IF({invalid_expr}, NULL, first.id) AS kept_id",
        f"{new_points_expr} AS new_points",
        f"""CASE WHEN {invalid_expr} THEN 'invalid' WHEN kept_id IS NOT NULL THEN 'repeated'
                 WHEN new_points IS NOT NULL THEN 'summed' END AS action""",
    )
