"""Generate a small dataset of mostly edge-case rows, skewed towards one job ID, file and employer.

All values, including the malformed JSON, are synthetic test data.
"""

import json
import random
from datetime import datetime, timedelta

from starload.postings.schema import DIMENSIONS, EXPORT_COLUMNS, FIELDS
from tests import by_hand

MISSING_VALUES = [None, "", "NA", "null", "#N/A N/A", "  ", " NA ", "\u2003\t"]
PADDING = [" ", "\t", "\n", "\r\n", "\x1c", "\x85", "\xa0", "\u3000", "\u200b"]
IDS = [f"id-{number}" for number in range(130)] + ["ID-1", "ид", "\uff5e", "\U0001f331"]
TEXTS_BY_COLUMN = {
    "title": [
        "Data Analyst",
        "DATA ANALYST",
        "Sr. Data Analyst",
        "ΟΔΥΣΣΕΥΣ",
        "İzmir Analyst",
        'a,"b"',
    ],
    "company_name": [
        "Acme",
        "ACME",
        "Acme, Inc.",
        "acme inc",
        "Acme LLC",
        "Acme Inc LLC",
        "Inc",
        "NAN",
        "Null",
        "Straße AG",
        "\uff5e",
        "\U0001f331",
        *(f"Firm {number}" for number in range(25)),
    ],
    "location": [
        "Kansas City, MO",
        "Kansas City, KS",
        "Anywhere",
        "United States (+3 others)",
        ", TX",
        "Austin, TX (+2 others)",
        "Paris, TX, USA",
        "Oslo, , NO",
        "Nan, NA",
        "Lima,PE",
        "Rome, ",
        "United States a\rb\nUnited States c, ZZ",
    ],
    "via": [
        "via Jobs",
        "via Aviation Jobs",
        "Via Roma",
        "vviaia",
        "via",
        "viaNULL",
        "via\t Board",
        "Board",
    ],
    "description": [
        "plain",
        'a, "b"\\ c\nd\r\ne\rf',
        "\\",
        '"',
        "#hash",
        "🌱 x",
        "long " * 3000,
    ],
    "extensions": [
        "[]",
        "['3 days ago', 'Full-time', 'Full-time', '']",
        """["Bachelor's", 'say "hi"']""",
        r"['a\tb', 'c\\n', 'it\'s', '\q']",
        """['closed', 'open, "inner"]""",
        "[None, 'x'] tail",
        "['x\\",
    ],
    "posted_at": [
        "3 days ago",
        "1 HOUR AGO",
        "30+ days ago",
        "9999 months ago",
        "12345 days ago",
        "2 weeks ago",
    ],
    "schedule_type": ["Full-time", "full-time", "Contractor"],
    "wfh": ["True", "true", None],
    "salary_type": ["a year", "an hour", "a month", "a day", "A Year"],
    "skills": [
        "[]",
        "['sql']",
        "['sql', 'r', 'sql']",
        "['r', 'SQL', 'c++']",
        "['', 'sql', 'c++', 'r'",
        "['open",
        "['\uff5e', '\U0001f331', 'sql']",
        r"['a\b', 'r']",
    ],
}
EDGE_CASE_TIMESTAMPS = [
    "2024-02-30 10:00:00",
    "2024-03-10 24:00:00",
    "2024-03-10 10:00:60",
    "2024-03-10 10:00",
    "0000-01-01",
    "2024-3-1",
    "2024-03-10 10:00:00.1234567",
    "2024-03-10T02:30:00",
    "2024-02-29",
    "2024-03-10 10:00:00Z",
    "1969-12-31 23:59:59.5",
    "1500-03-01",
    "2023-11-05 09:30:00.",
    "٢٠٢٤-٠٣-١٠",
]
SALARY_TEXTS = [
    "90000",
    "9e4",
    "90000.0",
    "+72000.5",
    "-1",
    "0",
    "-0",
    "1.5E+5",
    "30000",
    "270001",
]
EDGE_CASE_SALARY_TEXTS = [
    "85,000",
    "60K",
    "1e999",
    "Infinity",
    "1d",
    "0x1p3",
    "1_000",
    "--1",
]
SALARIES = [
    90000.0,
    90000.0,
    72000.5,
    30000.0,
    270001.0,
    1e7,
    -1.0,
    0.0,
    float("nan"),
    float("inf"),
    None,
    None,
]
WRONG_TYPE_VALUES = [None, 7, 1.5, True, [], ["x"], {"x": 1}]
MALFORMED_JSON = [
    "",
    "null",
    "[]",
    '"text"',
    "<html>",
    "{}",
    '{"jobs_results": [{"job_id": "cut',
    '{"a": 1} x',
]
AMBIGUOUS_JSON_BODIES = [
    '{"jobs_results": [{"job_id": "trailing"}]}]',
    '{"jobs_results": [{"job_id": "two"}]}, 5',
    '{"jobs_results": [{"job_id": "comma"},]}',
    '{"jobs_results": [{"job_id": "constant", "pay": NaN}]}',
    "{'jobs_results': [{'job_id': 'quotes'}]}",
    '{"jobs_results": "[{\\"job_id\\": \\"quoted\\"}]"}',
    '{"Jobs_Results": [{"job_id": "case"}], "jobs_results": [{"Job_Id": "case", "TITLE": "x"}]}',
    '{"jobs_results": 1, "jobs_results": [{"job_id": "a", "job_id": "twice", "title": "x", "title": 2}]}',
    '{"jobs_results": [{"job_id": "names", "": 1, "a.b": {"z": null, "y": [null]}, "q\\"": 2, "\uff5e": 3, "🌱": 4}]}',
    '{"jobs_results": [{"job_id": "respelled", "n": 1e2, "o": {"b": 1, "a": "\\u00e9"}}, {"job_id": "bare"}]}',
]


class _TestDataGenerator(random.Random):
    def time(self):
        """Return a timestamp in a five-month range, often at midnight so that ties and exact gaps occur."""
        jitter = self.choice([0, 0, 1, self.randrange(86_400_000_000)])
        return datetime(2024, 1, 1) + timedelta(
            days=self.randrange(150), microseconds=jitter
        )

    def text(self, name):
        if name == "job_id":
            value = IDS[0] if self.random() < 0.33 else self.choice(IDS)
        elif name == "timestamp":
            value = (
                self.choice(EDGE_CASE_TIMESTAMPS)
                if self.random() < 0.12
                else str(self.time())
            )
        elif name == "salary":
            value = self.choice(
                EDGE_CASE_SALARY_TEXTS if self.random() < 0.08 else SALARY_TEXTS
            )
        else:
            value = (
                TEXTS_BY_COLUMN[name][0]
                if self.random() < 0.33
                else self.choice(TEXTS_BY_COLUMN[name])
            )
        random_draw = self.random()
        if random_draw < 0.07 or value is None:
            return self.choice(MISSING_VALUES)
        return (
            self.choice(PADDING) + value + self.choice(PADDING)
            if random_draw < 0.15
            else value
        )

    def with_repeats(self, row_factory, num_rows):
        """Generate rows, some of which duplicate an earlier row exactly or differ from it in one field."""
        rows = []
        for _ in range(num_rows):
            row = row_factory()
            if rows and self.random() < 0.3:
                name = self.choice([None, self.choice(list(row))])
                row = self.choice(rows) | ({name: row[name]} if name else {})
            rows.append(row)
        return rows

    def export_row(self):
        return {
            column: self.text(
                column.removeprefix("raw_")
                if column.startswith("raw_")
                else "schedule_type"
            )
            for column in EXPORT_COLUMNS
        }

    def staged_row(self):
        typed_fields = {
            "timestamp": self.choice([self.time()] * 9 + [None]),
            "salary": self.choice(SALARIES),
        }
        return (
            {name: self.text(name) for name in FIELDS}
            | typed_fields
            | {"job_id": self.text("job_id") or "NA"}
        )

    def posting(self):
        posting = {name: self.text(name) for name in FIELDS[:6]}
        extension_values = [
            "Full-time",
            "it's",
            "both ' and \"",
            "a\\b\t\r\n",
            "",
            None,
            3,
            ["x"],
        ]
        posting["extensions"] = self.sample(extension_values, self.randrange(4))
        detected_fields = self.sample(["posted_at", "schedule_type"], self.randrange(3))
        posting["detected_extensions"] = {
            name: self.text(name) for name in detected_fields
        }
        posting["extra"] = self.choice(WRONG_TYPE_VALUES)
        for name in list(posting):
            random_draw = self.random()
            if random_draw < 0.12:
                del posting[name]
            elif random_draw < 0.16:
                posting[name] = self.choice(WRONG_TYPE_VALUES)
        return posting

    def body(self):
        results = [
            self.posting() if self.random() < 0.95 else self.choice(WRONG_TYPE_VALUES)
            for _ in range(7)
        ]
        response = {
            "jobs_results": (
                results if self.random() < 0.9 else self.choice(WRONG_TYPE_VALUES)
            )
        }
        return json.dumps(
            response,
            indent=self.choice([None, 2]),
            ensure_ascii=self.choice([True, False]),
        )


def _generate_star_schema(generator, cleaned_rows):
    """Generate dimensions with legacy IDs and duplicates, and facts with null, orphaned and unknown foreign keys."""
    tables, foreign_keys = {}, {}
    for dimension in DIMENSIONS:
        names = list(dict.fromkeys(row[dimension.attribute] for row in cleaned_rows))
        members = [
            (by_hand.mint(name), name) for name in names if generator.random() < 0.6
        ]
        members += [
            (f"{generator.choice('0l')}-{n}", name)
            for n, name in enumerate(names)
            if generator.random() < 0.3
        ]
        tables[dimension.table] = [
            {"id": key, dimension.attribute: name}
            for key, name in members + members[:3]
        ]
        existing_ids = [key for key, _ in members]
        foreign_keys[dimension.key] = (
            existing_ids[:1] * 2 * len(names)
            + existing_ids
            + [*map(by_hand.mint, names), None, "", "?"]
        )
    tables["fact_job"] = [
        generator.staged_row()
        | {"job_id": job_id}
        | {key: generator.choice(ids) for key, ids in foreign_keys.items()}
        for job_id in IDS[1::3] + [f"old-{number}" for number in range(250)]
    ]
    return tables


def generate_edge_case_tables(seed, tricky_json):
    """Generate all tables of a dataset. `tricky_json` adds response bodies on which JSON parsers tend to disagree."""
    generator = _TestDataGenerator(seed)
    paths = ["exports/postings.csv"] * 4 + [
        "exports/postings_a.csv",
        "exports/postings.CSV",
        "x/postings.csv",
    ]
    timestamps = [datetime(2024, 4, 1), *(generator.time() for _ in range(20))]
    file_versions = [
        {
            "file_id": number,
            "path": path,
            "updated_at": generator.choice(timestamps),
            "size_bytes": number % 3,
        }
        for number in range(40)
        for path in [generator.choice(paths + [f"exports/postings_{number}.csv"] * 5)]
    ]
    export_rows = [
        row
        | {
            "row_id": 3 * number - 50,
            "file_id": generator.choice(
                [5, generator.randrange(30), generator.randrange(43)]
            ),
        }
        for number, row in enumerate(generator.with_repeats(generator.export_row, 600))
    ]
    bodies = (
        [generator.body() for _ in range(50)]
        + [None, *MALFORMED_JSON]
        + (AMBIGUOUS_JSON_BODIES if tricky_json else [])
    )
    bodies = generator.sample(bodies + bodies[:5], len(bodies) + 5)
    docs = {generator.text("job_id") or " ": generator.posting() for _ in range(60)}
    docs = {
        key: json.dumps({k: v for k, v in doc.items() if k != "job_id"})
        for key, doc in docs.items()
    }
    docs |= dict(zip(IDS[20:], MALFORMED_JSON)) | {
        "respelled": '{"o": {"a": "é", "b": 1.0}, "n": 100}'
    }
    staged_rows = [
        row | {"stage_id": 999 - n}
        for n, row in enumerate(generator.with_repeats(generator.staged_row, 400))
    ]
    rejected_rows = [
        row for row in map(by_hand.check, export_rows) if row["status"] == "rejected"
    ]
    generator.shuffle(export_rows)
    return {
        "posting_export": export_rows,
        "landing_files": file_versions,
        "search_responses": [
            {
                "response_id": 500 - 7 * number,
                "fetched_at": generator.time(),
                "body": body,
            }
            for number, body in enumerate(bodies)
        ],
        "posting_documents": [
            {"job_id": key, "seen_at": generator.time(), "doc": doc}
            for key, doc in docs.items()
        ],
        "staged_postings": staged_rows,
        "posting_rejects": rejected_rows[::2] + rejected_rows[::7] + [{}, {}],
        **_generate_star_schema(
            generator, [by_hand.normalise(row) for row in staged_rows]
        ),
    }
