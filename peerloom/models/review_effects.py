"""Estimate peer skill, task easiness and reviewer leniency from review verdicts.

The model is an L2-regularised logistic regression. A review passes with probability
`1 / (1 + exp(-s))`, where `s` is the sum of its peer, task and reviewer effects. The effects
minimise the negative log-likelihood plus half the sum of their squares.

Reviews are partitioned by peer into cached blocks, and each block solves for its peers' effects locally.
All other effects are shared: each has an owner block (`home`) that aggregates its derivatives, and is
optimised by conjugate gradients. Hot peers, with too many reviews for one block, are also shared. Only a
few aggregates per block are collected to the driver.
"""

from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.functions import broadcast, expr

from peerloom.functions.blocks import (
    BlockPartitioner,
    TablesByTopic,
    to_numpy_arrays,
    route_rows,
    serialize_messages,
    deserialize_messages,
)
from peerloom.functions.columns import union_all
from peerloom.functions.scratch import materialize
from peerloom.functions.skew import find_hot_keys
from peerloom.operators.outcomes import OPEN, PASSED, reviews
from peerloom.sources.tables import Tables

_ROLES = ("peer", "task", "reviewer")
_MAX_STEPS = 500
# Maximum change in a shared effect per step, since the curvature is only accurate locally.
_LONGEST_MOVE = 1.0
# Newton's method converges quadratically, so only rounding error remains after a step this small.
_LAST_OWN_STEP = 1e-7
_NO_HOME = -1
# Each effect is keyed by a term of the form "<role>:<name>".
_EACH_TERM = (
    f"explode(array({', '.join(f"'{role}:' || {role}" for role in _ROLES)})) AS term"
)
_FITTED = "term string, reviews long, effect double"


def fit_review_effects(tables: Tables, tolerance: float = 0.02) -> DataFrame:
    """Return the fitted `effect` and number of `reviews` for each `role` and `name`.

    Fitting stops when no absolute gradient exceeds `tolerance`. Since the L2 penalty alone has a
    curvature of 1, this also roughly bounds the error in each effect. Reviews with a null peer,
    task or reviewer are excluded, and names that appear only in those are returned with nulls.
    """
    verdicts = materialize(
        reviews(tables)
        .where(f"level <> {OPEN}")
        .selectExpr(
            "check_id",
            "peer",
            "task",
            "checking_peer AS reviewer",
            f"level = {PASSED} AS passed",
        )
    )
    fitted = _fit(verdicts.dropna(), tolerance)
    incomplete = verdicts.where(" OR ".join(f"{role} IS NULL" for role in _ROLES))
    if not incomplete.isEmpty():
        fitted = union_all(
            [
                fitted,
                incomplete.selectExpr(_EACH_TERM)
                .distinct()
                .join(fitted, "term", "left_anti"),
            ]
        )
    return fitted.selectExpr(
        "substring_index(term, ':', 1) AS role",
        "substr(term, instr(term, ':') + 1) AS name",
        "reviews",
        "effect",
    )


def _fit(verdicts: DataFrame, tolerance: float) -> DataFrame:
    with BlockPartitioner(verdicts.sparkSession, verdicts.count()) as blocks:
        by_peer = blocks.prepare(
            _build_block_tables, _assign_blocks(verdicts, blocks.count)
        )
        by_owner = blocks.prepare(
            _build_owner_tables, blocks.visit(_send_terms, by_peer)
        )
        training_data, routes = (
            messages.where("topic <> 'terms'") for messages in (by_peer, by_owner)
        )
        model, step = blocks.visit(_init_model, routes), (0.0, 0.0)
        for _ in range(_MAX_STEPS):
            trial = blocks.visit(partial(_send_trial_effects, move=step), routes, model)
            derivatives = blocks.visit(_send_derivatives, training_data, trial)
            model = materialize(
                blocks.visit(
                    partial(_update_model, move=step), routes, model.union(derivatives)
                ),
                model,
            )
            stats = deserialize_messages(model.where("topic = 'sums'").toArrow()).get(
                "sums"
            )
            if stats is None or pc.max(stats["steepest"]).as_py() <= tolerance:
                final = blocks.visit(
                    partial(_send_trial_effects, move=(0.0, 0.0)), routes, model
                )
                local_effects = blocks.visit(
                    _get_local_effects, by_peer, final, schema=_FITTED
                )
                return materialize(
                    local_effects.union(
                        blocks.visit(
                            _get_shared_effects, by_owner, model, schema=_FITTED
                        )
                    ),
                    model,
                )
            step = _compute_step(stats)
    raise ArithmeticError(f"The effects did not settle within {_MAX_STEPS} steps")


def _assign_blocks(verdicts: DataFrame, count: int) -> DataFrame:
    """Assign each review a `block` and each of its effects an owner block, salting hot peers."""
    hot_keys = find_hot_keys(verdicts, ["peer"], expr("count(*) AS slices"))
    is_hot = "false"
    if hot_keys is not None:
        verdicts = verdicts.join(broadcast(hot_keys), "peer", "left")
        is_hot = "slices IS NOT NULL"

    def hash_to_block(columns: str) -> str:
        return f"int(pmod(xxhash64({columns}), {count}))"

    return verdicts.selectExpr(
        *_ROLES,
        "passed",
        f"IF({is_hot}, {hash_to_block('check_id, reviewer')}, {hash_to_block('peer')}) AS block",
        f"IF({is_hot}, {hash_to_block('peer')}, {_NO_HOME}) AS peer_home",
        f"{hash_to_block('task')} AS task_home",
        f"{hash_to_block('reviewer')} AS reviewer_home",
    )


def _dictionary_encode(names: pa.ChunkedArray) -> tuple[pa.Array, np.ndarray]:
    """Return the sorted distinct names and the index of each input name in that dictionary."""
    dictionary = pc.unique(names).sort()
    return dictionary, pc.index_in(names, dictionary).to_numpy()


def _build_block_tables(rows: pa.Table) -> TablesByTopic:
    """Build a block's `terms`, their owners (`homes`), and `verdicts` with each role encoded as a term index."""
    terms, verdicts = [], {"passed": rows["passed"]}
    for role in _ROLES:
        names, indices = _dictionary_encode(rows[role])
        owners = np.empty(len(names), np.int16)
        owners[indices] = rows[f"{role}_home"].to_numpy()
        verdicts[role] = indices + sum(map(len, terms))
        term = pc.binary_join_element_wise(role, names, ":")
        terms.append(
            pa.table({"term": term, "reviews": np.bincount(indices), "home": owners})
        )
    terms = pa.concat_tables(terms)
    return {
        "terms": terms.drop_columns("home"),
        "homes": terms.select(["home"]),
        "verdicts": pa.table(verdicts),
    }


def _send_to_owners(block: int, tables: TablesByTopic, per_term: pa.Table) -> pa.Table:
    return route_rows(block, "reports", per_term, tables["homes"]["home"].to_numpy())


def _send_terms(block: int, tables: TablesByTopic) -> pa.Table:
    terms = tables["terms"]
    return _send_to_owners(
        block,
        tables,
        terms.append_column("reader", pa.array(np.full(len(terms), block, np.int16))),
    )


def _build_owner_tables(parcels: pa.Table) -> TablesByTopic:
    """Build an owner block's `terms`, and `routes` mapping each incoming row to its sender and term index."""
    received = deserialize_messages(parcels)["reports"]
    terms, indices = _dictionary_encode(received["term"])
    counts = np.bincount(indices, received["reviews"].to_numpy()).astype(np.int64)
    return {
        "terms": pa.table({"term": terms, "reviews": counts}),
        "routes": pa.table({"reader": received["reader"], "place": indices}),
    }


def _init_model(home: int, tables: TablesByTopic) -> pa.Table:
    """Initialise an owner block's model. `bend` is the Hessian-vector product with the search `direction`."""
    zeros = np.zeros(pc.max(tables["routes"]["place"]).as_py() + 1)
    model = dict.fromkeys(("effect", "direction", "gradient", "bend"), zeros) | {
        "curvature": zeros + 1
    }
    return serialize_messages(home, [(home, "model", pa.table(model))])


def _compute_step(stats: pa.Table) -> tuple[float, float]:
    """Return the Newton step size along the search direction and the conjugate gradient coefficient (beta)."""
    slope, curvature, beta_numerator, numerator_slope = map(
        np.sum, to_numpy_arrays(stats, "slope", "bend", "lean", "lean_change")
    )
    if curvature <= 0:
        return 0.0, 0.0
    max_step_size = _LONGEST_MOVE / pc.max(stats["longest"]).as_py()
    step_size = np.clip(-slope / curvature, -max_step_size, max_step_size)
    return float(step_size), float(
        (beta_numerator + step_size * numerator_slope) / curvature
    )


def _apply_step(model: pa.Table, length: float, share: float) -> pa.Table:
    """Return the updated effects and directions. Single precision suffices for values that only guide the search."""
    effect, direction, gradient, curvature, hvp = (
        values.astype(float)
        for values in to_numpy_arrays(
            model, "effect", "direction", "gradient", "curvature", "bend"
        )
    )
    next_direction = share * direction - (gradient + length * hvp) / curvature
    return pa.table(
        {
            "effect": effect + length * direction,
            "direction": next_direction.astype(np.float32),
        }
    )


def _send_trial_effects(
    home: int, tables: TablesByTopic, move: tuple[float, float]
) -> pa.Table:
    destinations, indices = to_numpy_arrays(tables["routes"], "reader", "place")
    return route_rows(
        home, "trial", _apply_step(tables["model"], *move).take(indices), destinations
    )


def _get_trial_values(tables: TablesByTopic, column: str) -> np.ndarray:
    """Return the trial value of `column` for each term in a block, or 0 for local peers."""
    owner_order = np.argsort(tables["homes"]["home"].to_numpy(), kind="stable")
    received = tables["trial"][column].to_numpy()
    values = np.zeros(len(owner_order))
    values[owner_order[-len(received) :]] = received
    return values


def _solve_local_peers(
    tables: TablesByTopic,
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return a mask of local peers, their optimal effects given the shared ones, and each review's pass probability."""
    peer, task, reviewer, passed = to_numpy_arrays(
        tables["verdicts"], *_ROLES, "passed"
    )
    peer = peer.astype(np.intp)
    shared_effects = _get_trial_values(tables, "effect")
    offset = shared_effects[peer] + shared_effects[task] + shared_effects[reviewer]
    is_local = tables["homes"]["home"].to_numpy()[: peer.max() + 1] == _NO_HOME
    effect, step = np.zeros(len(is_local)), np.inf
    for _ in range(_MAX_STEPS):
        prob = 1 / (1 + np.exp(-(offset + effect[peer])))
        if np.abs(step).max() < _LAST_OWN_STEP:
            return is_local, effect, prob
        step = (
            is_local
            * (np.bincount(peer, passed - prob) - effect)
            / (np.bincount(peer, prob * (1 - prob)) + 1)
        )
        # The curvature grows at most exponentially, so a log-damped Newton step never overshoots.
        effect += np.sign(step) * np.log1p(np.abs(step))
    raise ArithmeticError(
        f"The peers' effects did not settle within {_MAX_STEPS} steps"
    )


def _pack_derivatives(
    gradient: np.ndarray, curvature: np.ndarray, bend: np.ndarray
) -> dict[str, np.ndarray]:
    return {
        "gradient": gradient,
        "curvature": curvature.astype(np.float32),
        "bend": bend.astype(np.float32),
    }


def _send_derivatives(block: int, tables: TablesByTopic) -> pa.Table:
    """Send a block's contribution to the shared effects' derivatives, with local peer effects profiled out."""
    peer, task, reviewer = role_indices = to_numpy_arrays(tables["verdicts"], *_ROLES)
    is_local, _, prob = _solve_local_peers(tables)
    curvature = prob * (1 - prob)
    direction = _get_trial_values(tables, "direction")
    logit_delta = direction[peer] + direction[task] + direction[reviewer]
    logit_delta -= (
        is_local
        * np.bincount(peer, curvature * logit_delta)
        / (np.bincount(peer, curvature) + 1)
    )[peer]
    per_review = (
        prob - tables["verdicts"]["passed"].to_numpy(),
        curvature,
        curvature * logit_delta,
    )
    per_term = (
        sum(np.bincount(indices, values, len(direction)) for indices in role_indices)
        for values in per_review
    )
    return _send_to_owners(block, tables, pa.table(_pack_derivatives(*per_term)))


def _update_model(
    home: int, tables: TablesByTopic, move: tuple[float, float]
) -> pa.Table:
    """Apply a step, sum the received derivatives and L2 penalty, and emit the `model` and the next step's `sums`."""
    trial = _apply_step(tables["model"], *move)
    indices = tables["routes"]["place"].to_numpy()
    effect, direction = to_numpy_arrays(trial, "effect", "direction")
    derivatives = to_numpy_arrays(tables["reports"], "gradient", "curvature", "bend")
    gradient, curvature, hvp = (
        np.bincount(indices, values) + penalty
        for values, penalty in zip(derivatives, (effect, 1, direction))
    )
    model = {"effect": effect, "direction": direction} | _pack_derivatives(
        gradient, curvature, hvp
    )
    stats = {
        "steepest": np.abs(gradient).max(),
        "longest": np.abs(direction).max(),
        "slope": np.sum(gradient * direction),
        "bend": np.sum(hvp * direction),
        "lean": np.sum(hvp * gradient / curvature),
        "lean_change": np.sum(hvp * hvp / curvature),
    }
    return serialize_messages(
        home,
        [
            (home, "model", pa.table(model)),
            (home, "sums", pa.Table.from_pylist([stats])),
        ],
    )


def _get_local_effects(_: int, tables: TablesByTopic) -> pa.Table:
    is_local, effect, _ = _solve_local_peers(tables)
    return (
        tables["terms"]
        .take(np.flatnonzero(is_local))
        .append_column("effect", pa.array(effect[is_local]))
    )


def _get_shared_effects(_: int, tables: TablesByTopic) -> pa.Table:
    return tables["terms"].append_column("effect", tables["model"]["effect"])
