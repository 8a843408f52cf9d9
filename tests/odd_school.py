"""Generate a small school dataset covering every edge case the table schemas allow.

All data is synthetic, including the deliberately corrupted CSV lines.
"""

import datetime as dt
import itertools
import random

from peerloom.schema import STORED_TABLES

INT_MAX = 2**31 - 1
HOT_KEY_PEER = "shared badge"
EDGE_CASE_NAMES = [
    "",
    " padded ",
    "P00",
    "p00 ",
    'comma, "quote"',
    '"',
    "#hash",
    "semi;bar|tab\t",
    "line\nbreak",
    'two\r\n\n"breaks\r',
    "back\\slash",
    "é",
    "é",
    "～",
    "\U0001f989",
    "nickname",
    "peer:colon",
]
PEERS = [HOT_KEY_PEER, *EDGE_CASE_NAMES, *(f"p{number:02}" for number in range(12))]
CHAIN_PEERS = [f"chain{number}" for number in range(7)]
ISOLATED_PEERS = ["alone", "pair1", "pair2"]

TASKS = [
    ("G1_first", None, 100),
    ("G3_text_tools", "G1_first", 5),
    ("G9_last", "G3_text_tools", 100),
    ("G10_capstone", "G9_last", INT_MAX),
    ("NET1_sockets", "G1_first", 100),
    ("DB1_flat_store", "G3_text_tools", 100),
    ("ALG3_route_finder", "GFX1", 100),
    ("GFX1", "g2", INT_MAX),
    ("g2", '3D1, "clay"', 100),
    ('3D1, "clay"', "ALG3_route_finder", 100),
    ("Orientation", None, 0),
    ("", "never stored", 100),
    ("new\nline7", "", 100),
    ("77", "77", 100),
    ("G٣", "77", 100),
]
TITLES = [title for title, _, _ in TASKS]

DATES = [
    dt.date.fromisoformat(text)
    for text in (
        "2023-10-09 2023-10-10 2023-10-11 2023-10-16 2023-10-17 2023-12-31 2024-01-01 "
        "2024-02-28 2024-02-29 2024-03-01 2024-07-01 2024-10-10 2024-10-11"
    ).split()
]
BIRTHDAYS = [
    dt.date(2000, 2, 29),
    dt.date(1582, 10, 10),
    dt.date(1, 1, 1),
    dt.date(9999, 12, 31),
]
TIMES = [
    0,
    1,
    32_399_999_999,
    32_400_000_000,
    43_199_500_000,
    43_200_000_000,
    60_000_120_000,
    86_399_999_999,
]
STATES = ["Start"] * 6 + ["Success"] * 6 + ["Failure", "success"]
AMOUNTS = [0, -3, 4, 79, 80, 100, 100, 100, 101, INT_MAX]


class _DataGenerator:
    def __init__(self, seed: int):
        self.random = random.Random(seed)
        self.pick = self.random.choice

    def chance(self, probability: float) -> bool:
        return self.random.random() < probability

    def peer(self) -> str:
        return HOT_KEY_PEER if self.chance(0.3) else self.pick([*PEERS, "ghost"])

    def task(self) -> str:
        return self.pick([*TITLES[:6] * 3, *TITLES, "NET9_unknown"])

    def date(self) -> dt.date:
        return DATES[1] if self.chance(0.3) else self.pick(DATES)

    def numbered(self, rows: list[tuple]) -> list[tuple]:
        """Prepend shuffled, non-contiguous IDs: some negative, most too large to represent exactly as doubles."""
        ids = self.random.sample(range(-5, 2 * len(rows)), len(rows))
        return [
            (row_id if row_id < 20 else 2**62 + row_id, *row)
            for row_id, row in zip(ids, rows)
        ]

    def stage(self, missing_probability: float) -> list[tuple]:
        if self.chance(missing_probability):
            return []
        is_happy_path = self.chance(0.65)
        states = (
            ["Start", "Success"]
            if is_happy_path
            else self.random.choices(STATES, k=self.pick([1, 1, 2, 4]))
        )
        return [(state, self.pick(TIMES)) for state in states]


def generate_edge_case_school(seed: int) -> dict[str, list[tuple]]:
    gen = _DataGenerator(seed)
    pick, peer = gen.pick, gen.peer
    checks = gen.numbered([(peer(), gen.task(), gen.date()) for _ in range(500)])
    check_ids = [check[0] for check in checks]
    missing_check_id = max(check_ids) + 1
    event_check_ids = [*check_ids, missing_check_id, *[check_ids[0]] * 25]

    p2p = []
    for check_id in event_check_ids:
        reviewer = peer()
        p2p += [
            (check_id, peer() if gen.chance(0.1) else reviewer, *row)
            for row in gen.stage(0.05)
        ]
    friends = [(peer(), peer()) for _ in range(45)]
    friends += [
        *itertools.pairwise(["p00", *CHAIN_PEERS]),
        ("pair2", "pair1"),
        ("alone", "alone"),
        ("alone", "ghost"),
    ]
    school = {
        "peers": [
            (name, pick(BIRTHDAYS)) for name in PEERS + CHAIN_PEERS + ISOLATED_PEERS
        ],
        "tasks": TASKS,
        "checks": checks,
        "p2p": gen.numbered(p2p),
        "verter": gen.numbered(
            [(check_id, *row) for check_id in event_check_ids for row in gen.stage(0.5)]
        ),
        "xp": gen.numbered(
            [(pick(event_check_ids), pick(AMOUNTS)) for _ in range(700)]
        ),
        "transferred_points": gen.numbered(
            [
                (peer(), peer(), pick([-2, 0, 1, 2, 3, 5, INT_MAX, -INT_MAX - 1]))
                for _ in range(250)
            ]
        ),
        "friends": gen.numbered(friends),
        "recommendations": gen.numbered([(peer(), peer()) for _ in range(110)]),
        "time_tracking": gen.numbered(
            [
                (peer(), gen.date(), pick(TIMES), pick([1] * 9 + [2] * 9 + [0, 3]))
                for _ in range(1200)
            ]
        ),
    }
    school["check_calls"] = _generate_calls(gen, school)
    school["import_lines"] = _generate_deliveries(gen, school)
    return school


def _generate_calls(gen: _DataGenerator, school: dict[str, list[tuple]]) -> list[tuple]:
    """Generate calls skewed toward a few existing checks, many of which have unfinished reviews."""
    checks = {check[0]: check for check in school["checks"]}
    completed_ids = {
        row[1] for row in school["p2p"] if row[3] in ("Success", "Failure")
    }
    reviews = [row for row in school["p2p"] if row[1] in checks]
    target_reviews = (
        [row for row in reviews if row[1] not in completed_ids][:20]
        + reviews[:20]
        + reviews[:1] * 15
    )
    calls = []
    for seq in range(-3, 1500, 3):
        _, check_id, reviewer, _, _ = gen.pick(target_reviews)
        _, peer, task, _ = checks[check_id]
        kind = gen.pick(["p2p"] * 9 + ["verter"] * 4 + ["xp"] * 6 + ["XP"])
        if gen.chance(0.1):
            peer, task, check_id = (
                gen.peer(),
                gen.task(),
                max(checks) + gen.pick(range(1, 60)),
            )
        event = [peer, reviewer, task, gen.pick(STATES), gen.pick(TIMES)]
        arguments = [
            None if gen.chance(0.02) else value
            for value in (*event, check_id, gen.pick(AMOUNTS))
        ]
        calls.append((seq, kind, gen.date(), *arguments))
    calls += gen.random.sample(calls, 40)
    gen.random.shuffle(calls)
    return calls


def _format_csv_field(value, kind: str, separator: str, force_quote: bool) -> str:
    if value is None:
        return ""
    if kind == "time":
        value = (dt.datetime.min + dt.timedelta(microseconds=value)).time()
    text = str(value)
    if force_quote or not text or set(text) & {separator, '"', "\r", "\n"}:
        return '"' + text.replace('"', '""') + '"'
    return text


# Replacement values for corrupting a field. Some are valid for one type; most are invalid for all types.
_CORRUPT_FIELDS = [
    *(
        "",
        '""',
        " ",
        "007",
        "-0",
        "+1",
        "1.0",
        "1e3",
        " 1",
        "1\n",
        "٣",
        "3",
        "2147483648",
        "9" * 19,
    ),
    *("2023-02-29", "0000-01-01", "0001-01-01", "2024-1-01", "2024-01-01T"),
    *("24:00:00", "12:60:00", "12:00", "12:00:00.", "12:00:00.5", "12:00:00.1234567"),
    *(
        '"open',
        'in"side',
        '"closed"late',
        '"a""b"',
        '"' + 'x""' * 3000 + '"',
        "start",
        "ghost",
    ),
]


def _generate_deliveries(
    gen: _DataGenerator, school: dict[str, list[tuple]]
) -> list[tuple]:
    """Generate CSV lines for clean and corrupt deliveries, one that references a corrupt one, and edge-case files."""
    files = []
    for delivery_id, separator in enumerate(",;|\t"):
        is_corrupt = delivery_id % 2 == 1
        parent_delivery_id = 1 if delivery_id == 2 else delivery_id
        parent_keys = {
            "peers": [f"new{parent_delivery_id}_{n}" for n in range(12)]
            + EDGE_CASE_NAMES,
            "tasks": [f"NEW{parent_delivery_id}_{n}" for n in range(12)] + TITLES,
            "checks": [1000 * (parent_delivery_id + 1) + n for n in range(12)]
            + [school["checks"][0][0]] * 6,
        }
        for name, table in STORED_TABLES.items():
            lines = []
            for n in range(40 if is_corrupt else 12):
                primary_keys = {
                    "peers": f"new{delivery_id}_{n}",
                    "tasks": f"NEW{delivery_id}_{n}",
                }
                values = [primary_keys.get(name, 1000 * (delivery_id + 1) + n)]
                for field in table.fields[1:]:
                    pools = {"date": DATES, "time": TIMES, "int": AMOUNTS}
                    values.append(
                        gen.pick(
                            parent_keys.get(field.parent)
                            or field.allowed
                            or pools[field.kind]
                        )
                    )
                if is_corrupt and gen.chance(0.05):
                    values[0] = gen.pick(school[name])[0]
                fields = [
                    _format_csv_field(value, field.kind, separator, gen.chance(0.2))
                    for value, field in zip(values, table.fields)
                ]
                while is_corrupt and gen.chance(0.35):
                    fields[gen.pick(range(len(fields)))] = gen.pick(_CORRUPT_FIELDS)
                line = separator.join(fields)
                if is_corrupt and gen.chance(0.1):
                    lines.append(
                        gen.pick([None, "", line + separator, fields[0], line, line])
                    )
                lines.append(line)
            files.append((f"delivery{delivery_id}", name, separator, lines))

    files += [
        ("doomed chain", "tasks", ",", [f"DEEP{n},DEEP{n + 1},1" for n in range(20)]),
        (
            "sound chain",
            "tasks",
            ",",
            [f"LONG{n},LONG{n + 1},1" for n in range(20)] + ["LONG20,,1"],
        ),
        ("ring a", "tasks", ",", ["RING1,RING2,1"]),
        ("ring b", "tasks", ",", ["RING2,RING1,1"]),
        ("on the doomed chain", "checks", ",", ["9000,p00,DEEP0,2025-01-01"]),
        ("on the doomed chain", "xp", ",", ["9000,09000,1"]),
        ("header only", "xp", ",", []),
        ("unknown table", "Peers", ",", ["someone,2000-01-01"]),
        ("unknown separator", "peers", ":", ["someone:2000-01-01"]),
    ]
    line_ids = itertools.count(2**40, 3)
    return [
        (next(line_ids), file_name, table, separator, line_no, line)
        for file_name, table, separator, lines in files
        for line_no, line in enumerate(['any "header', *lines], start=1)
    ]
