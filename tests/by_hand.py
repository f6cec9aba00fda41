"""Row-by-row reference implementation of the load in plain Python, used to verify the Spark jobs."""

import json
import math
import re
import uuid
from collections import Counter
from datetime import datetime

from starload.functions.text import NULL_TOKENS
from starload.postings.schema import DETAIL_FIELDS, DIMENSIONS, FIELDS, REQUIRED_FIELDS
from tests.helpers import assert_same_rows, collect_rows, read_table_rows

MAIN_FIELDS = FIELDS[1:6]


def null_if_missing(value):
    return None if value in NULL_TOKENS else value


def clean_text(value):
    return null_if_missing(value and value.strip())


def mint(name):
    return str(uuid.uuid5(uuid.NAMESPACE_URL, "nan" if name is None else name))


def parse_tags(text):
    return set((text or "").split("'")[1:-1:2]) - {""}


def has_pay(fact):
    return fact["salary"] is not None and 0 < fact["salary"] < math.inf


def is_complete(row):
    return all(row[name] is not None for name in REQUIRED_FIELDS)


def check(raw_row):
    row = {
        name: (value := null_if_missing(raw_row[f"raw_{name}"])) and value.strip()
        for name in FIELDS
    }
    status = "valid" if is_complete(row) else "rejected"
    return row | {
        "row_id": raw_row["row_id"],
        "file_id": raw_row["file_id"],
        "status": status,
    }


def to_time(text):
    if not re.fullmatch(r"(?a)\d{4}-\d\d-\d\d([ T]\d\d:\d\d:\d\d(\.\d{1,6})?)?", text):
        raise ValueError(text)
    return datetime.fromisoformat(text)


def to_number(text):
    if set(text) - set("0123456789+-.eE") or not math.isfinite(float(text)):
        raise ValueError(text)
    return float(text)


def _reject_json_constant(constant):
    raise ValueError(constant)


def parse_json_object(text):
    """Parse `text` into a dict, or return None if it is not a well-formed JSON object."""
    try:
        value = json.loads(text or "", parse_constant=_reject_json_constant)
    except ValueError:
        return None
    return value if isinstance(value, dict) else None


def null_if_wrong_type(value, expected_type):
    return value if isinstance(value, expected_type) else None


def extract_postings(response):
    """Return a `(pos, posting)` pair for each JSON object in a response's `jobs_results`."""
    results = (
        null_if_wrong_type(
            (parse_json_object(response["body"]) or {}).get("jobs_results"), list
        )
        or []
    )
    return [
        (pos, posting)
        for pos, posting in enumerate(results)
        if isinstance(posting, dict)
    ]


def extract_declared_fields(doc):
    detected_extensions = null_if_wrong_type(doc.get("detected_extensions"), dict) or {}
    extensions = null_if_wrong_type(doc.get("extensions"), list)
    return (
        {name: null_if_wrong_type(doc.get(name), str) for name in MAIN_FIELDS}
        | {
            "extensions": extensions
            and [null_if_wrong_type(item, str) for item in extensions]
        }
        | {
            name: null_if_wrong_type(detected_extensions.get(name), str)
            for name in ("posted_at", "schedule_type")
        }
    )


def flatten_document(key, seen_at, doc):
    row = (
        dict.fromkeys(FIELDS)
        | extract_declared_fields(doc)
        | {"job_id": key, "timestamp": seen_at}
    )
    row |= {name: clean_text(row[name]) for name in FIELDS[:6]}
    row |= {name: null_if_missing(row[name]) for name in ("posted_at", "schedule_type")}
    return row | {
        "extensions": None if row["extensions"] is None else repr(row["extensions"])
    }


def _format_row_timestamp(row):
    return row | {"timestamp": row["timestamp"].isoformat(" ", "microseconds")}


def normalise(staged_row):
    row = staged_row | {name: null_if_missing(staged_row[name]) for name in FIELDS}
    location_parts = row["location"].split(", ") if row["location"] else []
    city, row["state"], *_ = location_parts + ["anywhere"] * 2
    row["city"] = re.sub("(?<=United States).*", "", city)
    row["via"] = row["via"] and "".join(row["via"].split("via"))
    pay_periods = {"a year": "yearly", "an hour": "hourly", "a month": "monthly"}
    row["salary_type"] = pay_periods.get(row["salary_type"], row["salary_type"])
    return row | {
        d.attribute: null_if_missing(row[d.attribute] and row[d.attribute].lower())
        for d in DIMENSIONS
    }


class ReferenceWarehouse:
    """In-memory model of a dataset's warehouse, backed by dicts and lists."""

    def __init__(self, data_dir):
        self.documents = {
            row["job_id"]: (row["seen_at"], parse_json_object(row["doc"]) or {})
            for row in read_table_rows(data_dir, "posting_documents")
        }
        self.rejects = Counter(
            tuple(row.values()) for row in read_table_rows(data_dir, "posting_rejects")
        )
        self.members = {
            dimension: read_table_rows(data_dir, dimension.table)
            for dimension in DIMENSIONS
        }
        self.facts = {
            row["job_id"]: row for row in read_table_rows(data_dir, "fact_job")
        }
        self.staged = []

    def apply(self, posting, fetched_at):
        """Upsert one posting and return its key, or None if it has no key."""
        key = null_if_wrong_type(posting.get("job_id"), str)
        if key is not None:
            fields = self.documents.get(key, (None, {}))[1] | posting
            self.documents[key] = fetched_at, {
                name: fields[name] for name in fields.keys() - {"job_id"}
            }
        return key

    def upsert(self, responses):
        """Upsert all postings and return those without a key as rejected rows."""
        return [
            _format_row_timestamp(
                flatten_document(None, response["fetched_at"], posting)
            )
            for response in sorted(
                responses, key=lambda response: response["response_id"]
            )
            for _, posting in extract_postings(response)
            if self.apply(posting, response["fetched_at"]) is None
        ]

    def key_of(self, dimension, name):
        existing_ids = [
            member["id"]
            for member in self.members[dimension]
            if member[dimension.attribute] == name
        ]
        if not existing_ids:
            self.members[dimension].append(
                {"id": mint(name), dimension.attribute: name}
            )
        return min(existing_ids, default=mint(name))

    def load_star(self, staged_rows, *extra_columns):
        """Load rows in order and return the new facts, with `extra_columns` copied from their source rows."""
        new_facts = []
        for row in [
            normalise(row) for row in staged_rows if row["job_id"] not in self.facts
        ]:
            foreign_keys = {d.key: self.key_of(d, row[d.attribute]) for d in DIMENSIONS}
            if row["job_id"] not in self.facts:
                self.facts[row["job_id"]] = foreign_keys | {
                    name: row[name] for name in ("job_id", *DETAIL_FIELDS)
                }
                new_facts.append(
                    self.facts[row["job_id"]]
                    | {name: row.get(name) for name in extra_columns}
                )
        return new_facts

    def run_daily(self, export_rows, responses, *extra_columns):
        feed_rejects, self.staged = self.upsert(responses), []
        for key, document in sorted(self.documents.items()):
            row = flatten_document(key, *document)
            if is_complete(row):
                self.staged.append(row | {"source": "feed"})
            else:
                feed_rejects.append(_format_row_timestamp(row))
        staged_rows, export_rejects = stage_export(export_rows)
        self.staged += staged_rows
        self.rejects |= Counter(
            tuple(row[name] for name in FIELDS) for row in feed_rejects + export_rejects
        )
        return self.load_star(self.staged, *extra_columns)

    def stream_feed(self, responses):
        """Apply responses in order, and after each one load the upserted documents that are complete."""
        new_facts = []
        for response in sorted(responses, key=lambda response: response["response_id"]):
            keys = {
                self.apply(posting, response["fetched_at"])
                for _, posting in extract_postings(response)
            }
            rows = [
                flatten_document(key, *self.documents[key]) | response
                for key in sorted(keys - {None})
            ]
            for row in filter(is_complete, rows):
                new_facts += self.load_star([row], "response_id")
        return new_facts

    def assert_star_equals(self, warehouse):
        assert_same_rows(warehouse.facts.read(), self.facts.values())
        for dimension, members_df in warehouse.members().items():
            assert_same_rows(members_df, self.members[dimension])

    def assert_documents_equal(self, warehouse):
        actual_rows = collect_rows(warehouse.documents.read())
        assert len(actual_rows) == len(self.documents)
        assert {
            row["job_id"]: (row["seen_at"], parse_json_object(row["doc"]) or {})
            for row in actual_rows
        } == self.documents

    def assert_equals(self, warehouse):
        self.assert_star_equals(warehouse)
        self.assert_documents_equal(warehouse)
        assert_same_rows(warehouse.rejects.read(), self.reject_rows())
        expected_staged = [{name: row[name] for name in FIELDS} for row in self.staged]
        assert_same_rows(warehouse.staged.read().select(*FIELDS), expected_staged)

    def reject_rows(self):
        return [
            dict(zip(FIELDS, values, strict=True)) for values in self.rejects.elements()
        ]


def stage_export(export_rows):
    """Split the export into staged rows and rejected rows, both in `row_id` order."""
    staged_rows, rejected_rows = [], []
    for row in sorted(map(check, export_rows), key=lambda row: row["row_id"]):
        if row["status"] == "valid":
            row |= {name: null_if_missing(row[name]) for name in FIELDS}
        try:
            if row["status"] == "rejected" or row["job_id"] is None:
                raise ValueError("incomplete")
            timestamp, salary = row["timestamp"] and to_time(row["timestamp"]), row[
                "salary"
            ] and to_number(row["salary"])
            staged_rows.append(
                row | {"timestamp": timestamp, "salary": salary, "source": "export"}
            )
        except ValueError:
            rejected_rows.append({name: row[name] for name in FIELDS})
    return staged_rows, rejected_rows
