"""Generators for edge-case test tables. All values, including the malformed ones, are synthetic."""

import csv
import io
import random
from datetime import datetime, timedelta

from curbstone.schema import INTEGER_TYPES, SOURCE_COLUMNS
from tests.support import make_archive_rows, ticket

# U+FF5E sorts after the emoji in UTF-16 but before it by code point; the two é differ only in normalization form.
TEXTS = [
    "",
    " ",
    "a",
    "A",
    "a ",
    "NULL",
    "\u00e9",
    "e\u0301",
    "\uff5e",
    "😀",
    "x,y",
    '"',
    'a",b',
    "O'Neil",
    "\\",
    "#1",
    "\t",
]
INTEGERS = [0, 0, 1, 2, 3, 9, 10, 100, -1, 2**31 - 1, -(2**31)]
VALID_DATES = [
    "01/01/2020",
    "2/29/2020",
    "12/31/2020",
    "1/1/2021",
    "02/28/2021",
    "3/01/2021",
    "07/04/2021",
    "7/4/2021 9:00",
    "07/11/2021",
    "07/19/2021",
    "07/4/20215",
    "06/30/2022",
    "07/04/2022",
    "07/05/2022\n",
    "12/31/2022é/1",
]
EDGE_CASE_DATES = [
    "12/31/2019",
    "01/01/2023",
    "07/04/2023",
    "10/10/1582",
    "01/01/0001",
    "12/31/9999",
    "01/01/0000",
    "02/29/2021",
    "13/01/2021",
    "0/1/2021",
    "001/1/2021",
    " 07/04/2021",
    "07/04/21",
    "2021-07-04",
    "٠٧/٠٤/٢٠٢١",
    "7/+4/2021",
    "",
    "//",
]
VALID_TIMES = ["1200A", "1200P", "0100a", "0830pm", "1159PM", "0959Am"]
EDGE_CASE_TIMES = ["0030A", "1330P", "0860A", "0830", "0830A\n", ""]
EXPIRIES = [
    0,
    88888888,
    20210704,
    20210703,
    20200229,
    20210229,
    20211130,
    20215931,
    20216001,
    20210000,
    10000101,
    15821010,
    99991231,
    210704,
    202107041,
    -20210704,
    2**63 - 1,
]
COUNTIES = [
    "K",
    "K",
    "Kings",
    "KINGSs",
    "K ",
    "QNS",
    "Q",
    "BK",
    "BX",
    "MN",
    "Richmond",
    "RICHM",
    "NULL",
    "P",
    "",
    "😀",
]
NUMBER_FIELDS = [
    " 7 ",
    "+7",
    "-0",
    "007",
    "3.0",
    "1E10",
    "1e-3",
    "1.",
    ".5",
    "N/A",
    "+",
    " ",
    "\t7",
    "٧",
    "2147483648",
    "9" * 19,
    "",
]
HOLIDAYS = [
    "2020-01-01",
    "2021-07-04",
    "2021-07-04",
    "2021-07-11",
    "2022-12-31",
    "2022-03-03",
    "2023-07-04",
    "1582-10-10",
    "2021-02-29",
    "2022-7-4",
    "2022-07-05\n",
    " 2021-01-01",
    "0000-01-01",
    "Easter",
    "",
    None,
]
VALUES_BY_COLUMN = {
    **{name: INTEGERS if name in INTEGER_TYPES else TEXTS for name in SOURCE_COLUMNS},
    "summons_number": [*range(80_000_000_000, 80_000_000_120), 0, -5],
    "plate_id": ["FLEET"] * 6 + TEXTS[:5],
    "registration_state": ["XW"] * 4 + ["", "xw"],
    "issue_date": VALID_DATES * 4 + EDGE_CASE_DATES,
    "violation_time": VALID_TIMES * 3 + EDGE_CASE_TIMES,
    "vehicle_expiration_date": EXPIRIES,
    "violation_county": COUNTIES,
    "street_code1": [0] * 40 + [-1] + list(range(1, 200)),
    "street_name": TEXTS + [f"Street {number}" for number in range(200)],
}


def generate_tables(seed=1):
    rng = random.Random(seed)
    return {
        "tickets": _tickets(rng),
        "ticket_feed": _generate_feed(rng),
        "extract_lines": _generate_extract_lines(rng),
        "holidays": [{"public_holiday": day} for day in HOLIDAYS],
        "spelling_rules": _generate_spelling_rules(rng),
    }


def generate_learnable_tables(seed=1):
    """Mix edge-case tickets and deliveries with many whose county is predictable from their precinct."""
    rng = random.Random(seed)

    def make_ticket(summons_number):
        precinct = rng.randrange(11, 91)
        street = rng.randrange(40)
        county = ["NY", "BX", "Kings", "Q", "R"][(precinct - 11) // 16]
        return ticket(
            summons_number=summons_number,
            issue_date=f"{rng.randint(1, 12)}/{rng.randint(1, 28)}/{rng.randint(2020, 2022)}",
            violation_time=f"{street % 4 * 3 + rng.randint(1, 3):02d}15P",
            street_name=f"Avenue {street}",
            issuer_precinct=precinct,
            issuing_agency=rng.choice(["T", "T", "P", "O'Neil"]),
            violation_code=rng.randrange(20, 30),
            violation_county=county if rng.random() < 0.95 else rng.choice(["K", "Q"]),
        )

    # Naive Bayes treats these two columns as counts, so a single value of two billion would outweigh all other tickets.
    edge_cases = [
        row
        for row in _tickets(rng)
        if max(INTEGERS) not in (row["issuer_precinct"], row["violation_code"])
    ]
    arrival = {"received_at": datetime(2023, 8, 1)}
    return {
        "tickets": edge_cases + [make_ticket(i) for i in range(6000)],
        "ticket_feed": _generate_feed(rng)
        + [{**make_ticket(i), "delivery_id": i, **arrival} for i in range(1000, 2200)],
    }


def _generate_ticket(rng):
    values = {
        name: None if rng.random() < 0.04 else rng.choice(choices)
        for name, choices in VALUES_BY_COLUMN.items()
    }
    return {**values, "fiscal_year": rng.choice([2017, 2020, 2021, 2022, 2023])}


def _tickets(rng):
    rows = [_generate_ticket(rng) for _ in range(400)]
    rows += [{**_generate_ticket(rng), "summons_number": 1000 + i} for i in range(100)]
    republished = [{**row, "fiscal_year": 2023} for row in rng.sample(rows, 60)]
    swapped_null_rows = [
        ticket(summons_number=7, street_code2=None, street_code3=5, fiscal_year=2021),
        ticket(summons_number=7, street_code2=5, street_code3=None, fiscal_year=2022),
    ]
    rows += (
        republished
        + swapped_null_rows
        + [ticket(summons_number=80_000_000_001, plate_id="FLEET")] * 280
    )
    rng.shuffle(rows)
    return rows


def _generate_feed(rng):
    start = datetime(2021, 7, 3, 23, 59, 59, 999_999)
    rows = [
        {
            **_generate_ticket(rng),
            "delivery_id": i,
            "received_at": start + timedelta(hours=12 * rng.randrange(20)),
        }
        for i in range(-5, 250)
    ]
    for row in rows[:40]:
        row["summons_number"] = rng.randrange(1090, 1110)
    rows += rng.sample(rows, 30) + [rows[0]] * 140
    rng.shuffle(rows)
    return rows


def _generate_spelling_rules(rng):
    columns = [
        "registration_state",
        "plate_type",
        "vehicle_body_type",
        "vehicle_make",
        "street_name",
        None,
    ]
    return [
        {
            "rule_id": rule_id,
            "column_name": rng.choice(columns),
            "spelling": rng.choice([*TEXTS[:9], "xw", None]),
            "replacement": rng.choice([*TEXTS[:4], "XW", None]),
        }
        for rule_id in rng.sample(range(-10, 1000), 70)
    ]


def _format_csv_line(fields, quoting=csv.QUOTE_MINIMAL):
    """Format ``fields`` as a CSV line. Newlines are removed because the archive stores one row per line."""
    buffer = io.StringIO()
    csv.writer(buffer, quoting=quoting, lineterminator="\n").writerow(fields)
    return buffer.getvalue().replace("\n", "")


def _generate_extract(rng, columns, n_rows, spell=str.title, quoting=csv.QUOTE_MINIMAL):
    lines = [
        _format_csv_line([spell(name.replace("_", " ")) for name in columns], quoting)
    ]
    for _ in range(n_rows):
        fields = [
            (
                rng.choice(NUMBER_FIELDS)
                if rng.random() < 0.04
                else _generate_ticket(rng).get(name)
            )
            for name in columns
        ]
        row = rng.choice(
            [fields] * 12 + [fields[:-1], fields[:2], [*fields, "surplus"]]
        )
        lines.append(
            rng.choice(
                [_format_csv_line(row, quoting)] * 25
                + ["", "   ", "\t", ",", lines[0], lines[-1]]
            )
        )
    return lines


def _generate_extract_lines(rng):
    shuffled = rng.sample(SOURCE_COLUMNS, len(SOURCE_COLUMNS))
    files = {
        "A_fy2020.csv": _generate_extract(rng, SOURCE_COLUMNS, 150),
        "b_fy2023_1.csv": [
            "",
            "  ",
            *_generate_extract(
                rng, shuffled, 60, spell=lambda name: f" {name.upper()} "
            ),
        ],
        "b_fy20235.csv.gz": _generate_extract(
            rng,
            ["paint", *SOURCE_COLUMNS[:9], "plate_id", ""],
            40,
            quoting=csv.QUOTE_ALL,
        ),
        "_hidden_fy21 +50%25 [é]={a,b}*?:.csv": _generate_extract(rng, shuffled, 20),
        "in/a folder_fy_fy2019.csv": _generate_extract(
            rng, ["issue_date", "summons_number"], 20
        ),
        "header_only_fy2022.csv": _generate_extract(rng, SOURCE_COLUMNS, 0),
        "blank_fy2022.csv": ["", " "],
        "no_known_column.csv": [
            "Colour,Size,Weight,Serial",
            "red,1,1.5,1",
            "blue,2,-2E3,3000000000",
        ],
        "one_column_fy2021.csv": ["Plate ID", "\t", '""', "#1", '" "', "a,b"],
    }
    rows = make_archive_rows(files)
    rng.shuffle(rows)
    return rows
