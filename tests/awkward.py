"""Synthetic input tables with a high rate of edge-case values and ties."""

import random
from datetime import date, datetime

from tests.support import make_download_row
from wardscore.feeds import CARE, DIRECTORY, EXPERIENCE, READMISSIONS, Feed

FACILITY_IDS = [f"{number:06d}" for number in range(1, 70)] + [
    *(
        "7",
        " 000008 ",
        "01014F",
        "1014F",
        "1014f",
        "1234567890",
        "+5",
        "-5",
        "２",
        "\t9",
        "😀",
    ),
    *("", "  ", None),
]
ORPHAN_IDS = ["900001", "900002"]
BATCHES = [
    "",
    "007",
    "20230101T000000-aaaaaa",
    "20231231T000000-bbbbbb",
    "20240501T000000-cccccc",
    "a b/c=%41:{*}",
]
LOAD_TIMES = [
    datetime(2023, 1, 1),
    datetime(2023, 3, 12, 2, 30),
    datetime(2023, 7, 1),
    datetime(2023, 11, 7, 3),
    datetime(2023, 12, 31, 23, 59, 59, 999_999),
    datetime(2024, 1, 1),
    datetime(2024, 3, 4),
    datetime(2024, 3, 4, 0, 0, 0, 1),
    datetime(2024, 5, 1),
]

INVALID_NUMBERS = [
    *("Not Available", "N/A", "*", " N/A", "NaN", "Infinity", "", "  ", None),
    *("7e1", "1,204", "73%", ".5", "5.", "3\n", "\t3", "٣", "1d"),
]
TEXTS = [
    "a",
    " a ",
    "B",
    "é",
    "\uffee",
    "😀",
    "two\nlines",
    'say "hi", \\',
    "\xa0",
    "",
    " ",
    None,
]
INTEGER_STRINGS = [
    "12",
    "+007",
    "-3",
    "0",
    "2147483647",
    "2147483648",
    "3.0",
    *INVALID_NUMBERS[:4],
]
RATES = [
    "0.1500",
    "0.1501",
    " 0.2 ",
    "0.12345",
    "-0.12345",
    "1.0500",
    "0",
    "-0",
    "9.99994",
] * 3
RATES += ["9.99995", *INVALID_NUMBERS]
PERCENTS = ["71", "71.005", "104.5", "-1", "100", "0.00", "999.994", "55.5"] * 3
PERCENTS += ["999.995", *INVALID_NUMBERS]
MEASURE_IDS = [
    "READM_30_HOSP_WIDE",
    "READM_30_AMI",
    " READM_30_HF",
    "OP_18b",
    "SEP_1 ",
] * 3 + ["op_18B", " ", None]
DATES = ["07/01/2019", " 01/01/2020", "02/29/2020"] * 4 + [
    "02/29/2021",
    "7/1/2019",
    "2019-07-01",
    "10/10/1582",
    None,
]

COLUMN_VALUES = {
    "state": ["VA"] * 20
    + ["va ", "TX", "TX", "007", "v/a=%41", "{*}", "é", "\t", "", " ", None],
    "hospital_type": ["Acute"] * 12 + ["ACUTE", "", None, None],
    "hospital_ownership": ["Public", "Private", "private", None],
    "zip_code": ["501", "00501", "23220-1234", " ", None],
    "emergency_services": ["Yes", " yes ", "No", "Y", None],
    "hospital_overall_rating": ["1", "2", "3", "3", "4", "5", " 03", "9", "-1"] * 3
    + INVALID_NUMBERS,
    "measure_id": MEASURE_IDS,
    "hcahps_measure_id": [
        "H_COMP_1_A_P",
        "H_CLEAN_HSP_A_P",
        "H_OVERALL",
        " H_OVERALL",
        "h_overall",
        "",
        None,
    ],
    "start_date": DATES,
    "end_date": DATES,
    "excess_readmission_ratio": RATES,
    "predicted_readmission_rate": RATES,
    "expected_readmission_rate": RATES,
    "number_of_discharges": INTEGER_STRINGS,
    "top_box_percent": PERCENTS,
    "bottom_box_percent": PERCENTS,
    "response_rate_percent": PERCENTS,
    "score": [
        "150",
        "150.5",
        "-2.5",
        "99.995",
        "1000",
        "2147483647.4",
        "2147483647.5",
        "busy",
    ]
    * 3
    + INVALID_NUMBERS,
    "sample": INTEGER_STRINGS,
}

DOWNLOADS = [
    (
        "hospital_general",
        "new",
        '\ufeff"State",FACILITY ID, Facility-Name \r\n\r\nva,70,"A, ""B""\nC"\r\nTX,71\n \nVA,1,x,y,z',
    ),
    (
        "hospital_general",
        "new",
        '\n\nFacility ID,,State,Hospital Overall (Rating)\n#2,lost,VA,04\n"",,\\,\n',
    ),
    ("hospital_general", "new", "Facility ID"),
    ("hospital_general", "new", ""),
    ("hospital_general", "new", "\ufeff"),
    ("hospital_general", "twice", "State,STATE,State,Facility ID\nVA,TX,OH,72\n"),
    ("hospital_general", "007", "Facility ID,Surprise\n73,1\n"),
    ("readmissions", "007", "Facility ID,Measure ID\n1,READM_30_AMI\n1,READM_30_AMI\n"),
    ("readmissions", "a b/c=%41:{*}", "Facility ID\n"),
    (
        "readmissions",
        "20230101T000000-aaaaaa",
        'Facility ID,"Rate (30-day), All",A - B\n1,2,3\n',
    ),
    ("readmissions", "20231231T000000-bbbbbb", None),
    (
        "readmissions",
        "../%2F é",
        "Facility ID,Measure ID,Start Date,Predicted Readmission Rate\n70,READM_30_HOSP_WIDE,07/01/2019,0.2",
    ),
    ("hcahps", "new", "Facility ID,HCAHPS Measure ID\n1,H_OVERALL\n"),
    ("hcahps", "new", None),
    ("readmissions", "", "Facility ID\n5\n"),
    ("hcahps", "bare", "Facility ID\r\n"),
    (
        "timely_care",
        "new",
        f'Facility ID,Measure ID,Score,Footnote\n2,SEP_1,50,"{"long, " * 20_000}"\n',
    ),
    (
        "timely_care",
        "partly",
        'Sample,Score,Facility ID\n2147483648,1.5,00\n-1,+2, 9223372036854775808\n,"",0',
    ),
    ("timely_care", "partly", None),
    ("unheard_of", "new", "Facility ID\n1\n"),
]


def _generate_raw_rows(feed: Feed, n_rows: int, rng: random.Random) -> list[dict]:
    """Generate random rows, each followed by near-duplicates so every column is exercised as a tiebreaker."""
    pools = {name: COLUMN_VALUES.get(name, TEXTS) for name in feed.raw_columns}
    pools |= {
        "facility_id": FACILITY_IDS if feed is DIRECTORY else FACILITY_IDS + ORPHAN_IDS,
        "_ingest_ts": LOAD_TIMES,
        "_source_file": ["a.csv", "b.csv", "B.csv"],
        "_batch_id": BATCHES,
    }
    rows = []
    for _ in range(n_rows):
        row = {name: rng.choice(pool) for name, pool in pools.items()}
        rows += [
            row,
            *(
                {**row, name: rng.choice(pools[name])}
                for name in rng.sample(list(pools), 2)
            ),
        ]
    return rows


def _generate_check_log(rng: random.Random) -> list[dict]:
    batch_ids = [
        f"202401{day:02d}T{hour:02d}" for day in range(1, 9) for hour in range(3)
    ] + ["1", "9", "é"]
    return [
        {
            "batch_id": rng.choice(batch_ids),
            "run_ts": rng.choice(LOAD_TIMES),
            "table_name": rng.choice(["silver_hospital", "silver_care_measure"]),
            "check_name": rng.choice(
                ["pk(k)", "pk_unique(k)", "pk_not_null(k)", "x pk_unique(k)", "fk(k)"]
            ),
            "severity": rng.choice(["HARD", "SOFT", "WARN", "hard"]),
            "result": rng.choice(
                ["pass", "pass", "pass", "pass", "fail", "warn", "PASS"]
            ),
            "rows_failed": rng.randrange(5),
            "detail": "",
        }
        for _ in range(300)
    ]


def generate_edge_case_tables(seed: int = 0) -> dict[str, list[dict]]:
    rng = random.Random(seed)
    sizes = {DIRECTORY: 160, READMISSIONS: 900, EXPERIENCE: 500, CARE: 700}
    return {
        **{
            feed.raw_table: _generate_raw_rows(feed, n_rows, rng)
            for feed, n_rows in sizes.items()
        },
        "feed_files": [
            make_download_row(file_id, *file)
            for file_id, file in enumerate(DOWNLOADS, -1)
        ],
        "hospital_beds": [
            {
                "report_id": report_id,
                "facility_id": rng.choice(FACILITY_IDS),
                "report_date": rng.choice([date(2023, 1, 1), date(2024, 1, 1), None]),
                "bed_count": rng.choice([None, -1, 0, 1, 99, 100, 299, 300, 9999]),
            }
            for report_id in range(200)
        ],
        "measure_vocabulary": [
            {"spelling": "a", "canonical_name": "B", "topic": "care"},
            {"spelling": "é", "canonical_name": "Accent", "topic": "experience"},
        ],
        "dq_run_log": _generate_check_log(rng),
    }
