"""Small test tables. All names, numbers and corrupted lines are synthetic."""

import math
import random
from datetime import datetime, timedelta, timezone
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql.pandas.types import to_arrow_schema

from larder.schemas import DEMAND_COLUMNS, SCHEMAS

NAN, INF = math.nan, math.inf
INT_MIN, INT_MAX = -(2**31), 2**31 - 1
BOM = "\N{ZERO WIDTH NO-BREAK SPACE}"
HEADER = ",".join(DEMAND_COLUMNS)

# Request form choices that do not appear in any of the tables below.
CUSTOM_CHOICES = {
    "category": ["Beverages", "Tarts"],
    "cuisine": ["Highland"],
    "center_type": ["HUB"],
}


def at(hours: float) -> datetime:
    """Return the timestamp ``hours`` after midnight UTC on an arbitrary fixed date."""
    return datetime(2024, 3, 1, tzinfo=timezone.utc) + timedelta(hours=hours)


def write_table(path: Path, name: str, rows: list[tuple]) -> None:
    """Write rows as a Parquet file with the declared schema of the table ``name``."""
    schema = to_arrow_schema(SCHEMAS[name])
    path.parent.mkdir(parents=True, exist_ok=True)
    pq.write_table(
        pa.Table.from_pylist(
            [dict(zip(schema.names, row, strict=True)) for row in rows], schema
        ),
        path,
    )


def write_tables(data_dir: Path, tables: dict[str, list[tuple]]) -> str:
    """Write every table to ``data_dir`` and return its path. Omitted tables are written empty."""
    for name in SCHEMAS:
        write_table(data_dir / f"{name}.parquet", name, tables.get(name, []))
    return str(data_dir)


def as_csv(rows: list[tuple]) -> str:
    """Serialize demand rows as CSV text with a header."""
    lines = (
        ",".join("NA" if value is None else str(value) for value in row) for row in rows
    )
    return "\n".join([HEADER, *lines]) + "\n"


def _with_duplicates(
    rng: random.Random, rows: list[tuple], n_duplicates: int, n_hot: int = 0
) -> list[tuple]:
    all_rows = [*rows, *rng.choices(rows, k=n_duplicates), *[rows[0]] * n_hot]
    rng.shuffle(all_rows)
    return all_rows


def make_edge_case_files() -> list[tuple]:
    """Build ``demand_files`` rows covering every kind of malformed input the parser must handle."""
    valid_line = "1,2,10,1000,9.5,10,0,1,7"
    edge_case_lines = [
        valid_line,
        "",
        " 2 ,\t3\t,NA,N/A,NaN,nan,NULL,null,",
        "3,1,10,1000,9.5,10,0,1",
        "4,1,10,1000,9,5,10,0,1,7",
        ",1,10,1000,9.5,10,0,1,7",
        "5,1,10,1000,9.5,10,0,1,12.0",
        "6,2147483648,10,1000,9.5,10,0,1,7",
        "9223372036854775807,-2147483648,-0,007,-0.50,10,0,1,2147483647",
        "9223372036854775808,1,10,1000,9.5,10,0,1,7",
        "7,+1,10,1000,9.5,10,0,1,7",
        "8,1,10,1000,1e3,10,0,1,7",
        "9,1,10,1000,9.,10,0,1,7",
        "10,1,10,1000,.5,10,0,1,7",
        "11,\N{FULLWIDTH DIGIT FOUR},10,1000,9.5,10,0,1,7",
        f"12,1,10,1000,{'9' * 400},10,0,1,7",
        "13,1,10,1000,Infinity,10,0,1,na",
        '"14",1,10,1000,9.5,10,0,1,7',
        "   ",
        HEADER,
        valid_line,
        "15,1,10,1000,9.5,10,0,1,7\r",
    ]
    contents = [
        "\n".join(edge_case_lines),
        BOM
        + HEADER.upper()
        + "\r\n\r\n1,3,10,1000,9.5,10,0,1,8\r\n16,3,10,1000,9.5,10,0,1,8\r\r\n",
        " Num Orders,\tID ,Week,Meal ID,Center ID,Base Price,Checkout Price,Homepage Featured,"
        "Emailer For Promotion,ÉQUIPE  İ ΟΔΟΣ,\n5,1,4,1000,10,20,15,0,0,late van,\n6,1,4,1000,10,20,15,0,0,,3",
        f"{HEADER},Base Price\n{valid_line},4\n",
        f"{HEADER},,\n{valid_line},,\n",
        "id,week\n1,2\n1.5,x\n3\n",
        HEADER.replace(",", ";") + "\n" + valid_line.replace(",", ";"),
        f"{HEADER}\r{valid_line}\r",
        f"{BOM}{BOM}{HEADER}\n{valid_line}",
        HEADER,
        HEADER + "\r",
        f"\n{HEADER}\n{valid_line}\n",
        f"{BOM}\r\n{valid_line}",
        BOM,
        " ",
        "",
        "",
        None,
    ]
    contents += [contents[0], contents[0], contents[2]]
    return [
        (100 - n, f"week_{n % 3}/center.csv", at(n % 2), content)
        for n, content in enumerate(contents)
    ]


def make_edge_case_tables() -> dict[str, list[tuple]]:
    """Build all seven tables with edge-case data that satisfies only their guaranteed constraints."""
    rng = random.Random(7)

    def perturb(value, *edge_cases):
        return value if rng.random() < 0.8 else rng.choice(edge_cases)

    # The last two strings sort in opposite orders by code point and by UTF-16 code unit.
    texts = [
        "Soup",
        "soup",
        "Soup ",
        " Soup",
        "",
        "NA",
        "#1",
        'a "b", c\\',
        "two\nlines",
        "dos\r\nand\rmac",
        None,
    ]
    texts += [
        "Cre\N{COMBINING CIRCUMFLEX ACCENT}pe",
        "Crêpe",
        "\N{FULLWIDTH TILDE}",
        "\N{STEAMING BOWL}",
    ]
    meals = [(997 + n, text, texts[-1 - n % 7]) for n, text in enumerate(texts)]
    areas = [0.7, 1.0, 2.25, 4.0, 15.0, 0.05, 3.3, 8.0, NAN, INF, None]
    centers = [
        (
            8 + n,
            perturb(495 + 3 * n, None),
            perturb(9 + n % 3, None),
            texts[2 * n % 11],
            area,
        )
        for n, area in enumerate(areas)
    ]

    def make_price():
        return perturb(
            rng.randrange(800, 52_000) / 100,
            None,
            NAN,
            INF,
            -INF,
            0.0,
            -25.0,
            10.0,
            500.0,
            120.125,
        )

    def make_features() -> tuple:
        base_price = make_price()
        return (
            perturb(rng.randint(1, 9), None, 0, 145, 146, INT_MIN, INT_MAX),
            perturb(rng.choice(centers)[0], None, 10, 200, -1),
            perturb(rng.choice(meals)[0], None, 3000, 2**40),
            perturb(make_price(), base_price, 0.005),
            base_price,
            perturb(rng.randint(0, 1), 0, None, 2),
            perturb(rng.randint(0, 1), 0, None, -1),
        )

    def make_orders():
        return perturb(rng.randint(50_000, 50_120), None, 0, -3, INT_MIN, INT_MAX)

    def make_attributes(features: tuple) -> tuple:
        meal = next((row for row in meals if row[0] == features[2]), meals[0])
        center = next((row for row in centers if row[0] == features[1]), centers[0])
        edge_cases = [
            texts,
            texts,
            [None, 800],
            [None, 101],
            ["x" * 5000, None],
            [NAN, None, 0.25, 0.35],
        ]
        return tuple(
            perturb(value, *cases)
            for value, cases in zip(meal[1:] + center[1:], edge_cases)
        )

    demand = [(n, *make_features(), make_orders()) for n in range(600)]
    updates = [
        (
            n * 3,
            at(rng.randint(0, 3)),
            perturb(rng.randrange(400, 700), None, 5),
            *make_features(),
            perturb(make_orders(), 1),
        )
        for n in range(400)
    ]
    requests = [
        (n, at(n / 4), *(values := make_features()), *make_attributes(values))
        for n in range(300)
    ]
    score_log = [
        (
            n,
            at(rng.randint(-30, 30)),
            rng.choice(["a", "A", "a ", "", *texts[-2:]]),
            perturb(rng.randrange(120), 0),
            *make_features()[1:3],
            perturb(rng.randrange(3), None, -7),
            perturb(
                rng.randrange(101) / 100,
                rng.random(),
                0.0625,
                0.5,
                -0.0,
                1.0,
                None,
                NAN,
                -1.0,
                55.0,
                INF,
            ),
            perturb(rng.randint(0, 1), None, -1, 1),
        )
        for n in range(900)
    ]
    score_log += [
        (900, at(0), "never_high", 1, 10, 997, 0, 0.1, 0),
        (901, at(0), "unjudged", 1, 10, 997, 0, 0.1, None),
    ]
    return {
        "meal_info": meals,
        "center_info": centers,
        "demand": _with_duplicates(rng, demand, 41, n_hot=30),
        "demand_files": make_edge_case_files(),
        "demand_updates": _with_duplicates(rng, updates, 60),
        "score_requests": _with_duplicates(rng, requests, 40, n_hot=150),
        "score_log": _with_duplicates(rng, score_log, 80, n_hot=400),
    }


def make_learnable_tables() -> dict[str, list[tuple]]:
    """Build tables in which orders decrease with price and increase with discounts and promotions."""
    rng = random.Random(11)
    meals = [
        (1000 + n, ["Buns", "Pies", "", None][n % 4], ["Coastal", "Orchard"][n % 2])
        for n in range(8)
    ]
    centers = [
        (10 + n, 600 + n % 2, 20, ["DEPOT", "KIOSK"][n % 2], 2.0 + n) for n in range(4)
    ]

    def make_features(meal: tuple, center: tuple) -> tuple:
        base_price = 100.0 + 40 * (meal[0] - 1000) + rng.randrange(1000) / 100
        checkout_price = round(base_price * rng.choice([1.05, 1, 0.9, 0.7]), 2)
        flags = (int(rng.random() < 0.25), int(rng.random() < 0.25))
        return (
            rng.randint(1, 145),
            center[0],
            meal[0],
            checkout_price,
            base_price,
            *flags,
        )

    def make_offering(offering_id: int) -> tuple:
        values = make_features(rng.choice(meals), rng.choice(centers))
        return (
            offering_id,
            *values,
            round(
                500 - values[3] + 120 * values[5] + 100 * values[6] + rng.gauss(0, 25)
            ),
        )

    def make_request(request_id: int) -> tuple:
        meal = rng.choice(meals)
        center = rng.choice(centers)
        return (
            request_id,
            at(request_id),
            *make_features(meal, center),
            *meal[1:],
            *center[1:],
        )

    demand = [make_offering(offering_id) for offering_id in range(700)]
    demand += [
        (700, None, 10, 1000, 90.0, 100.0, 0, 0, 400),
        (701, 5, 10, 1000, NAN, 100.0, 0, 0, 400),
        (702, 5, 10, 1000, 90.0, 0.0, 0, 0, 400),
        (703, 5, 10, 1000, 90.0, INF, 0, 0, 400),
        (704, 5, 99, 1000, 90.0, 100.0, 0, 0, 400),
        (705, 5, 14, 1000, 90.0, 100.0, 0, 0, 400),
        (706, 5, 10, 9999, 90.0, 100.0, None, 2, None),
        (707, 130, 10, None, -25.0, 100.0, 0, 0, 400),
    ]
    requests = [make_request(request_id) for request_id in range(120)]
    requests += [
        (120, at(0), *requests[0][2:]),
        (
            121,
            at(0),
            30,
            199,
            2999,
            136.0,
            150.0,
            0,
            0,
            "Buns",
            "Coastal",
            650,
            34,
            "DEPOT",
            4.0,
        ),
        (
            122,
            at(0),
            30,
            None,
            None,
            136.0,
            150.0,
            None,
            7,
            "Bunz",
            None,
            None,
            None,
            "x" * 3000,
            4.0,
        ),
        (
            123,
            at(0),
            30,
            10,
            1000,
            NAN,
            150.0,
            0,
            0,
            "Buns",
            "Coastal",
            600,
            20,
            "DEPOT",
            2.0,
        ),
        (
            124,
            at(0),
            30,
            10,
            1000,
            136.0,
            0.0,
            0,
            0,
            "Buns",
            "Coastal",
            600,
            20,
            "DEPOT",
            2.0,
        ),
        (
            125,
            at(0),
            None,
            10,
            1000,
            136.0,
            150.0,
            0,
            0,
            "Buns",
            "Coastal",
            600,
            20,
            "DEPOT",
            None,
        ),
    ]
    updates = [
        (n, at(n), *row[:-1], row[-1] + 150) for n, row in enumerate(demand[:250])
    ]
    contents = [
        as_csv(demand[start : start + 100]) for start in range(0, len(demand), 100)
    ]
    contents += ["id;week\n1;2\n", contents[0] + "cut,short\n"]
    return {
        "meal_info": [*meals, (1008, "Never sold", "Coastal")],
        "center_info": [*centers, (14, 600, 20, "DEPOT", None)],
        "demand": _with_duplicates(rng, demand, 20),
        "demand_files": [
            (n, f"export_{n}.csv", at(n), content) for n, content in enumerate(contents)
        ],
        "demand_updates": [
            *updates,
            (900, at(0), None, *demand[0][1:]),
            (901, at(0), *make_offering(900)),
        ],
        "score_requests": _with_duplicates(rng, requests, 15),
    }
