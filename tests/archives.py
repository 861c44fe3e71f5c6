"""Builders for small test archives. All names, texts and malformed records are synthetic."""

from __future__ import annotations

import csv
import io
import random
from datetime import datetime, timedelta
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql.pandas.types import to_arrow_schema

from entrylens.operators.emotions import CATEGORIES
from entrylens.sources import schemas

EMOTION_TO_CATEGORY = {
    **dict(
        zip(
            ["glee", "zeal", "calm.ish", "fury", "gloom", "dread", "repose", "trust"],
            CATEGORIES,
        )
    ),
    "Surprise (glad)": "Excitement",
    "heart's ease": "Satisfaction",
    "spite": "Anger",
}
EMOTIONS = [*EMOTION_TO_CATEGORY, "internal_id"]

SCHEMAS = {
    "journal_entries": schemas.ENTRIES,
    "emotion_scores": schemas.build_score_schema(["uuid", *EMOTIONS]),
    "emotion_categories": schemas.EMOTION_CATEGORIES,
    "stop_words": schemas.STOP_WORDS,
    "stored_neighbors": schemas.NEIGHBOR_LISTS,
    "export_records": schemas.EXPORT_RECORDS,
    "entry_revisions": schemas.REVISIONS,
    "view_requests": schemas.VIEW_REQUESTS,
}

_PEOPLE = [
    f"{first} {last}"
    for first in ("Ada", "Ben", "Cy", "Dée", "Eli")
    for last in ("Stone", "Reed", "O'Marsh")
]
_PLACES = [
    f"{town}, {county} County"
    for town in ("Ashby", "Oakford", "Elm", "Ryde")
    for county in ("Wend", "Tarn")
]
_TOPICS = [
    "Harvest",
    "Harvest Work",
    "Ferry",
    "Ferry Disputes",
    "School",
    "Fever",
    "Storm Work",
]
_WORDS = "river ferry wheat barn letter school snow storm meeting fever doctor wagon road the of and Monday".split()
_WORDS += [f"word{number}" for number in range(40)]
_EDGE_CASE_TAGS = [
    None,
    "",
    "  ",
    "|",
    "J.|the",
    "[[Ada Stone]]|\\tBEN REED\\r\\n",
    "Elm|Elm||Elm ",
    "Мельница|工場",
]
_EDGE_CASE_TEXTS = [
    None,
    "",
    " the of ",
    "[blank page]",
    "[blank page]",
    "Mayor Augusta may [[Ada Stone|Ada]] \\n river\nferry",
    ' "quoted", twice ""over"" and a final backslash \\',
    "one line\r\nanother\rand a third\n",
    "café café 1847 a_b well-known   #wheat \U0001d49c\U0001d49c",
    "river ferry",
    "river river ferry ferry",
]
_DATES = ["1871-03-04", "1871-03-30", "1888-02-29"]
_DATES += ["1889-02-29", "1890-07", "c. 1880", "1871-3-4", "1871-03-04\n", None]
_START_TIME = datetime(2024, 3, 1, 22)


def write_table(path: Path, table: str, rows: list[dict]) -> None:
    path.parent.mkdir(parents=True, exist_ok=True)
    pq.write_table(pa.Table.from_pylist(rows, to_arrow_schema(SCHEMAS[table])), path)


def write_archive(archive_dir: Path, **tables: list[dict]) -> str:
    """Write all archive tables. Omitted tables are empty, except the two lookup tables, which have default rows."""
    lookups = {
        "stop_words": [{"word": word} for word in ("the", "of", "and", "may", "o'er")],
        "emotion_categories": [
            {"emotion": e, "category": c}
            for e, c in {**EMOTION_TO_CATEGORY, "unscored": "Sad"}.items()
        ],
    }
    for table in SCHEMAS:
        write_table(
            archive_dir / f"{table}.parquet" / "part-0.parquet",
            table,
            {**lookups, **tables}.get(table, []),
        )
    return str(archive_dir)


def make_neighbor_list_row(
    facet: str, internal_id: int, *neighbor_ids: int | None
) -> dict:
    return {
        "facet": facet,
        "internal_id": internal_id,
        **dict(zip(schemas.NEIGHBOR_COLUMNS, neighbor_ids)),
    }


def _make_text_fields(rng: random.Random) -> dict:
    def sample_tags(choices: list[str]) -> str | None:
        return (
            rng.choice(_EDGE_CASE_TAGS)
            if rng.random() < 0.2
            else "|".join(rng.sample(choices, rng.randint(1, 3)))
        )

    words = rng.choices(
        _WORDS, [1 / (rank + 3) for rank in range(len(_WORDS))], k=rng.randint(2, 14)
    )
    hot_place_tag = rng.choice(
        [_PLACES[0], _PLACES[0].upper(), f"{_PLACES[0]}|{_PLACES[0]}"]
    )
    return {
        "text_only_transcript": " ".join(words),
        "people": sample_tags(_PEOPLE),
        "places": hot_place_tag if rng.random() < 0.36 else sample_tags(_PLACES),
        "topics": sample_tags(_TOPICS),
    }


def _make_entry(rng: random.Random, internal_id: int) -> dict:
    return {
        "internal_id": internal_id,
        "parent_id": rng.choice([1, 1, 1, 1, None, -1, *range(2, 14)]),
        "parent_name": 'Letter, "rough" copy',
        "uuid": rng.choice([f"u{internal_id}"] * 12 + [None, "", " ", "shared"]),
        "first_date": rng.choice(_DATES),
        **_make_text_fields(rng),
    }


def _make_scores(rng: random.Random, uuid: str | None) -> dict:
    invalid_values = [None, float("nan"), float("inf"), float("-inf")]
    scores = {
        name: rng.choice(invalid_values) if rng.random() < 0.04 else rng.random()
        for name in EMOTIONS
    }
    return {"uuid": uuid, **scores, "spite": 0.1}


def _make_export_records(rng: random.Random, ids: list[int]) -> list[dict]:
    def to_csv_record(entry: dict) -> str:
        buffer = io.StringIO()
        csv.writer(buffer).writerow(entry.get(name) for name in schemas.ENTRY_COLUMNS)
        return buffer.getvalue().removesuffix("\r\n")

    empty_fields = "," * 16
    exported_ids = [*ids[:6], 900, 901]
    records = [
        to_csv_record(
            _make_entry(rng, rng.choice(exported_ids)) | {"text_only_transcript": text}
        )
        for text in _EDGE_CASE_TEXTS
    ]
    records += [",".join(schemas.EXPORT_HEADERS), None, "", " "]
    records += [
        empty_fields,
        "7" + empty_fields[1:],
        "7" + empty_fields + ",",
        f'7{empty_fields}"cut off',
    ]
    records += [
        f"{invalid_id}{empty_fields}"
        for invalid_id in (
            "-7",
            " 7",
            "7.0",
            "٧",
            str(2**63),
            '7"',
            '"7"x',
            '"7\n"',
            '"Internal ID"',
        )
    ]
    records += [
        f'"007",,x,"{2**63 - 1}",""{"," * 12}',
        f'902{empty_fields}"{chr(34) * 2 * 20_000}"',
    ]
    return [
        {"record_id": i, "file_name": f"file{i % 3}.csv", "record_text": text}
        for i, text in enumerate(records)
    ]


def _make_revision(rng: random.Random, revision_id: int, ids: list[int]) -> dict:
    change_type = rng.choice(["upsert"] * 6 + ["delete", "delete", "UPSERT"])
    return {
        "revision_id": revision_id,
        "internal_id": rng.choice([*ids[:14], ids[0], ids[0], *range(500, 510)]),
        "edited_at": (
            None
            if rng.random() < 0.15
            else _START_TIME + timedelta(hours=rng.choice([0, 1, 3, 30, 700]))
        ),
        "received_at": _START_TIME + timedelta(days=rng.randint(0, 60)),
        "change_type": change_type,
        **(
            {}
            if change_type == "delete"
            else _make_text_fields(rng)
            | rng.choice([{}, {}, {"people": "Unheard Ofperson"}])
        ),
    }


def make_edge_case_tables() -> dict[str, list[dict]]:
    """Build tables for about 70 unordered entries with nulls, duplicates, ties, skewed tags, extreme ids and markup."""
    rng = random.Random(7)
    ids = [*range(1, 4), *range(5, 71), -5, 3_000_000_000]
    entries = [_make_entry(rng, internal_id) for internal_id in ids]
    for entry, text in zip(entries[2::3], _EDGE_CASE_TEXTS * 2):
        entry["text_only_transcript"] = text
    entries += [
        {**entries[0], "internal_id": duplicate_id, "uuid": f"u{duplicate_id}"}
        for duplicate_id in range(80, 86)
    ]
    entries += [{"internal_id": 99}]

    uuids = [entry["uuid"] for entry in entries[:60]] + [
        "u5",
        "u5",
        "u6",
        "U7",
        "unknown",
        None,
    ]
    scores = [_make_scores(rng, uuid) for uuid in uuids] + [{"uuid": "u66"}]
    scores += [
        {**dict.fromkeys(EMOTIONS, 0.1), "uuid": f"u{duplicate_id}"}
        for duplicate_id in range(80, 86)
    ]

    def sample_neighbor_ids(entry_id: int) -> list[int | None]:
        candidates = [
            entry_id,
            entry_id,
            entry_id + 1,
            entry_id + 1,
            entry_id - 1,
            entry_id - 1,
            entry_id + 2,
            2,
            None,
            rng.choice(ids),
            777,
        ]
        return [1, 2, 3, 4] if rng.random() < 0.2 else rng.choices(candidates, k=4)

    neighbor_lists = [
        make_neighbor_list_row(f, entry_id, *sample_neighbor_ids(entry_id))
        for entry_id in [*ids, 4, 777]
        for f in schemas.FACETS
        if rng.random() < 0.9
    ]
    neighbor_lists += [
        make_neighbor_list_row("People", 1, 1, 2, 3, 4),
        make_neighbor_list_row("", 2, 3, 2, None, 2),
        make_neighbor_list_row("01", 3, 3, 2, 1, 5),
    ]
    revisions = [_make_revision(rng, revision_id, ids) for revision_id in range(1, 61)]
    requests = [
        {
            "request_id": request_id,
            "requested_at": _START_TIME,
            "internal_id": rng.choice([1, 1, None, 777, *rng.sample(ids, 3)]),
            "facet": rng.choice([*schemas.FACETS, *schemas.FACETS, "People", None]),
        }
        for request_id in range(40)
    ]
    base_tables = {
        "journal_entries": entries,
        "emotion_scores": scores,
        "entry_revisions": revisions,
        "view_requests": requests,
    }
    tables = {
        name: rng.sample(rows + rows[:4], len(rows) + 4)
        for name, rows in base_tables.items()
    }
    return {
        **tables,
        "stored_neighbors": neighbor_lists,
        "export_records": _make_export_records(rng, ids),
    }


def make_minimal_tables() -> dict[str, list[dict]]:
    """Build tables with fewer entries than the neighbor list length and a single-term vocabulary."""
    return {
        "journal_entries": [
            {"internal_id": 1, "uuid": "u1", "parent_id": 1, "people": "Ada"},
            {"internal_id": 2},
        ],
        "emotion_scores": [{"uuid": "u1", **dict.fromkeys(EMOTIONS, 0.5)}],
        "stored_neighbors": [
            make_neighbor_list_row("people", 1, 1, 2, 3, 4),
            make_neighbor_list_row("places", 2, 1),
        ],
        "entry_revisions": [
            {
                "revision_id": 1,
                "internal_id": 3,
                "received_at": _START_TIME,
                "change_type": "upsert",
            }
        ],
        "view_requests": [{"request_id": 1, "requested_at": _START_TIME}],
    }
