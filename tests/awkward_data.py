"""Small versions of all input tables, covering many edge cases. All names, cards and patients are synthetic."""

import random
from datetime import date, datetime, time, timedelta
from decimal import Decimal

from tests.support import write_table

NAN, INF = float("nan"), float("inf")
EDGE_DAYS = [
    *(date(2013, 8, 31), date(2013, 9, 1), date(2013, 11, 30), date(2013, 12, 1)),
    *(date(2015, 12, 3), date(2015, 12, 4), date(2016, 3, 3), date(2016, 3, 4)),
    *(date(2014, 3, 9) + timedelta(days=offset) for offset in (0, 89, 179, 270)),
]
EDGE_TIMES = [
    *(
        time(23, 59, 59, 500_000),
        time(6, 59, 59, 500_000),
        time(6, 59, 59, 499_999),
        time(2, 30),
    ),
    *(time(17), time(16, 59, 59), time(23, 30, 59), time(23, 31)),
]
CARDHOLDER_NAMES = [
    "Ann Lee",
    " ann  lee ",
    "BO LEE",
    "LEE/ANN",
    "Éva Öz",
    "éva öz",
    "",
    " ",
    "A\tB",
    "X Y",
    "Иван Ли",
    None,
]
FRACTIONS = [
    ("1", "1"),
    ("1", "2"),
    ("2", "-3"),
    ("0", "0"),
    (None, "1"),
    ("4999.9999", "10000"),
    ("7", "0.0001"),
]
PASSENGER_NAMES = [
    "Lee, Mr. Bo",
    "Lee,\tMrs . Al",
    "Lee, MR. X",
    "No Comma",
    "A,, B",
    "A, Miss",
    "A, Jr, Master. B",
    "",
    None,
]
CATEGORIES = [
    *(
        "FRUIT",
        "VEGETABLE",
        "MEAT",
        "FISH",
        "CONDIMENTS",
        "FRESH PAST",
        "SALUMI",
        "CHEESE",
        "ROTISSERIE",
    ),
    *("BAGREUSE", "COFFEE", "meat", None),
]


def write_all_tables(folder):
    rng = random.Random(11)
    tables = {
        **_build_lookup_tables(),
        **_generate_history_tables(rng),
        **_generate_people_tables(rng),
        **_generate_csv_deliveries(rng),
        "embeddings": _generate_embeddings(rng),
    }
    for name, rows in tables.items():
        rng.shuffle(rows)
        write_table(folder, name, rows)


def _build_lookup_tables():
    outlets = [1, 1, 2, 3, 1, 4, 5, None, 2, 99, 2]
    return {
        "station_lookup": [
            (1, "1", "a", 1),
            (1, "1", "b", None),
            (1, "1", "c", 2),
            (1, "1", "d", 1),
            (1, "2", "a", 3),
        ],
        "pos_stations": [
            (1, 1, "a", 1, "Front End"),
            (2, 1, "c", 2, ""),
            (3, 1, "a", 3, ' Bar, "West" '),
        ],
        "outlet_lookup": [
            (1, "1", category, outlet) for category, outlet in zip(CATEGORIES, outlets)
        ],
        "sales_outlets": [
            (1, "Shop", "Retail", 1),
            (2, None, "QSR", 2),
            (3, "Grill", None, 1),
            (4, "x", "QSR", None),
            (5, "y", "QSR", 9),
        ],
        "stores": [(1, "Quay"), (2, None)],
    }


def _generate_history_tables(rng):
    tickets, payments, lines = [], [], []
    for ticket_no in range(900):
        day = (
            rng.choice(EDGE_DAYS)
            if ticket_no % 3 == 0
            else date(2013, 8, 20) + timedelta(days=rng.randrange(950))
        )
        time_of_day = (
            rng.choice(EDGE_TIMES)
            if ticket_no % 4 == 0
            else time(rng.randrange(8, 23), rng.randrange(60))
        )
        timestamp = datetime.combine(day, time_of_day)
        db_key, store = rng.choices(
            [(1, "1"), (1, "2"), (2, "1"), (1, "1 ")], [20, 2, 2, 1]
        )[0]
        ticket_key = (
            db_key,
            day + timedelta(days=rng.choices([0, 1, 400], [10, 1, 1])[0]),
            ticket_no,
        )

        def sample_row_date(day=day):
            return rng.choices([day, None, day - timedelta(days=1)], [30, 1, 1])[0]

        if ticket_no % 41:
            account = rng.choices(
                ["WALKIN", "EMP1", "emp2", " EMP3", "TEMP", "", "EM", None],
                [30, *[1] * 7],
            )[0]
            ticket_store = rng.choices([store, "2"], [20, 1])[0]
            station = rng.choices("abcdz", [9, 2, 2, 2, 1])[0]
            tickets.append(
                (
                    *ticket_key,
                    ticket_store,
                    station,
                    rng.randrange(3),
                    account,
                    sample_row_date(),
                    timestamp,
                )
            )
        for sequence_no in range(2, 2 + rng.choices([0, 1, 2, 4], [1, 12, 3, 1])[0]):
            card = rng.choices(
                [f"XXXX-00{rng.randrange(10, 22)}", "12", "", None], [20, 1, 1, 1]
            )[0]
            card_fields = (
                ("XXXX0000", "PREPAID CARD")
                if rng.random() < 0.34
                else (card, rng.choice(CARDHOLDER_NAMES))
            )
            payments.append(
                (
                    *ticket_key,
                    sequence_no,
                    store,
                    sample_row_date(),
                    timestamp,
                    *card_fields,
                )
            )
        for line_no in range(
            1500 if ticket_no == 7 else rng.choice([0, 1, 1, 2, 3, 4, 9])
        ):
            lines.append(
                (
                    *ticket_key,
                    line_no,
                    *_generate_ticket_line(rng, store),
                    sample_row_date(),
                )
            )
    history = {"tickets": tickets, "card_payments": payments, "ticket_lines": lines}
    return {
        name: rows + rng.sample(rows, 60) + rows[:1] * 200
        for name, rows in history.items()
    }


def _generate_ticket_line(rng, store):
    quantity = rng.choice(
        ["1", "-2", "0.0001", "0.3333", "-0.0005", "99999999999999.9999"]
    )
    fraction = rng.choice(FRACTIONS)
    net_amount = Decimal(rng.choice([0, -250, *rng.sample(range(1, 2500), 8)])) / 100
    return (
        rng.choices("SRU", [8, 1, 1])[0],
        rng.choices([store, "9"], [30, 1])[0],
        rng.choice(
            ["100001", "007", "7", str(rng.randrange(400)), str(rng.randrange(400))]
        ),
        rng.choice(CATEGORIES),
        rng.choice(["OIL", "VINEGAR", None]),
        *(None if value is None else Decimal(value) for value in (quantity, *fraction)),
        rng.choice([net_amount, net_amount + 1, None]),
        net_amount,
    )


def _generate_people_tables(rng):
    demographics = [
        (sex, age)
        for sex in ("male", "female", "Male", None)
        for age in (4.5, 9.99, 20, 27, -3, None, NAN, INF)
    ]
    demographics += [("unknown", None), ("other", 1e12)]
    passengers = [
        (
            3 * i,
            rng.choice([1, 1, 1, 1, 1, 1, 0, 2, None]),
            rng.choice([1, 2, 2, None]),
            rng.choice(PASSENGER_NAMES),
            *rng.choice(demographics),
            rng.choice([0, 1, None]),
            rng.choice([1, 2, None]),
            rng.choice(["C1", " ", "", None]),
            rng.choice(["V", "D", "Q", " ", "", None]),
        )
        for i in range(900)
    ]
    patients = [(i, *_generate_screening_record(rng)) for i in range(1, 260)]
    patients += [
        (1000 + i, 1, 100, 70, 0, 0, 30.5, 0.25, 30, int(i % 3 == 0))
        for i in range(130)
    ]
    return {"passengers": passengers, "patients": patients}


def _generate_screening_record(rng):
    is_positive = rng.random() < 0.4
    values = [
        *(
            rng.randrange(6),
            rng.randrange(80, 140) + 40 * is_positive,
            rng.randrange(60, 90),
            rng.randrange(10, 50),
        ),
        *(
            rng.randrange(20, 400),
            rng.uniform(18, 45),
            round(rng.expovariate(2), 3),
            rng.randrange(21, 80),
        ),
    ]
    missing_markers = [
        [0, None, NAN, -INF] if isinstance(value, float) else [0, None]
        for value in values
    ]
    features = (
        rng.choice(markers) if rng.random() < 0.1 else value
        for value, markers in zip(values, missing_markers)
    )
    return (*features, rng.choices([int(is_positive), None, 2], [30, 1, 1])[0])


def _generate_csv_deliveries(rng):
    """Generate raw CSV lines, many of them deliberately malformed."""
    header = "id,Survived,Pclass,Name,Sex,Age,SibSp,Parch,Cabin,Embarked"
    ages = [rng.choice(["", "7.5", "31"]) for _ in range(30)]
    passenger_files = {
        "a.csv": [
            header,
            *(
                f'{n},{n % 2},{n % 3 + 1},"Lee, Mr. ""Bo""",male,{age},1,1,,V'
                for n, age in enumerate(ages)
            ),
            *(
                '5,1,1,"Öz, Miss. É",female,-0.5,0,0,"",V',
                '"6","1",1," x ",female,"22",0,0,C1,D',
                "",
                header,
            ),
            *(
                '7,1,1,"open,female,3,0,0,,V',
                '8,1,1,st"ray,female,3,0,0,,V',
                '9,1,1,"a"b,female,3,0,0,,V',
            ),
            *(
                ",1,1,x,male,3,0,0,,V",
                "10,1,1,x,male,3,0,0,V",
                "11,1,1,x,male,3,0,0,,V,",
                "12,,,,,,,,,",
            ),
            *(
                f"13,1,1,x,male,{age},0,0,,V"
                for age in ("3.", ".5", "1e3", " 3", "+3", "NaN", "٣", "9" * 400, "003")
            ),
            *(
                "14,1.0,1,x,male,3,0,0,,V",
                "15,2147483648,1,x,male,3,0,0,,V",
                f"{2**63},1,1,x,male,3,0,0,,V",
            ),
            '16,0,3,"' + 'long, ""name"" ' * 3000 + '",male,3,0,0,,V',
        ],
        "b.csv": [
            'Age,Embarked,"Remarks, free",Sex,"Survived",pclass',
            '40,V,"a, b",female,1,x',
            "41,,,male,0,",
        ],
        "c.csv": [None, "50,1,1,x,male,3,0,0,,V"],
    }
    valid_line = "1,100,70,20,0,30.5,0.25,30,1"
    relabelled = [valid_line[:-1] + label for label in ("2", "-0")]
    patient_files = {
        "p.csv": [
            valid_line,
            valid_line,
            "",
            " ",
            ",,,,,,,,",
            valid_line + ",",
            valid_line.replace(",", ";"),
            *relabelled,
        ],
        "q.csv": [
            valid_line.replace("100", bad_value)
            for bad_value in ("1.5", "x", " 1", '"1"', "2147483648", "-5", "2000000000")
        ],
    }
    return {
        "passenger_csv": _enumerate_lines(passenger_files),
        "patient_csv": _enumerate_lines(patient_files),
    }


def _enumerate_lines(files):
    return [
        (name, line_no, text)
        for name, lines in files.items()
        for line_no, text in enumerate(lines, 1)
        if text is not None
    ]


def _generate_embeddings(rng):
    vectors = [[float(rng.randrange(3)) for _ in range(64)] for _ in range(60)] + [
        [0.5] * 64
    ] * 30
    vectors += [
        None,
        [],
        [1.0] * 63,
        [NAN] * 64,
        [None, *[1.0] * 63],
        [INF, *[1.0] * 63],
    ]
    return [
        (i, vector, rng.choice([0, 1, 2, 3, 3, None]))
        for i, vector in enumerate(vectors)
    ]
