"""Edge-case variants of the input tables. All data corruption here is synthetic, for testing."""

import math
import random
from datetime import date
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq

from rowcast.sources.tables import COLUMN_TYPES

MODEL_INPUTS = ("gym_competitors", "house_sales", "chapter_views", "free_trials")
LOOKUPS = ("country_groups", "linear_terms", "tree_nodes")

EDGE_CASE_TEXTS = [
    "",
    " ",
    "gb",
    "GB ",
    "O'Neil",
    "a\\b",
    "${x}",
    "-1.5",
    "1e3",
    "7\n",
    "～",
    "😀",
]
EDGE_CASE_VALUES = {
    "int": [None, 0, -1],
    "double": [None, math.nan, math.inf, -math.inf, -0.0],
    "string": [None, *EDGE_CASE_TEXTS],
    "boolean": [None],
    "date": [None, date(1969, 12, 31)],
    "timestamp": [None],
}
EDGE_CASE_FIELDS = [
    *("", '""', '"a,b"', " 1", "+1", "-0", "007", "1.", ".5", "1e5", "NaN", "١", "1 "),
    *("2147483647", "2147483648", "-2147483648", "9223372036854775808", "TRUE", "yes"),
    *("2024-02-29", "2023-02-29", "2024-1-5"),
]


def read_rows(data_dir: str, table: str) -> tuple[list[dict], pa.Schema]:
    arrow_table = pq.read_table(f"{data_dir}/{table}.parquet")
    return arrow_table.to_pylist(), arrow_table.schema


def write_rows(
    out_dir: Path, table: str, rows: list[dict], schema: pa.Schema, n_files: int = 1
):
    (out_dir / f"{table}.parquet").mkdir()
    for index in range(n_files):
        partition = pa.Table.from_pylist(rows[index::n_files], schema)
        pq.write_table(
            partition, out_dir / f"{table}.parquet" / f"part-{index}.parquet"
        )


def write_truncated_tables(source_dir: str, out_dir: Path, n_rows: int) -> str:
    """Copy lookup and saved model tables in full, and the first ``n_rows`` of the others."""
    for table in COLUMN_TYPES:
        rows, schema = read_rows(source_dir, table)
        write_rows(out_dir, table, rows if table in LOOKUPS else rows[:n_rows], schema)
    return str(out_dir)


def write_dirty_tables(source_dir: str, out_dir: Path) -> str:
    """Copy the tables with dirty data injected and rows shuffled across several files."""
    rng = random.Random(7)
    for table in COLUMN_TYPES:
        rows, schema = read_rows(source_dir, table)
        if table in MODEL_INPUTS:
            rows = _corrupt_records(rows, table, rng)
        elif table == "export_lines":
            rows = _corrupt_lines(rows, rng)
        rng.shuffle(rows)
        write_rows(out_dir, table, rows, schema, n_files=4)
    return str(out_dir)


def _corrupt_records(rows: list[dict], table: str, rng: random.Random) -> list[dict]:
    # Deduplicate before corrupting, because rows that share an id must remain exact duplicates.
    id_column = next(iter(COLUMN_TYPES[table]))
    rows = list({row[id_column]: row for row in rows}.values())
    for row in rows[1:]:
        for column, data_type in COLUMN_TYPES[table].items():
            if data_type in EDGE_CASE_VALUES and rng.random() < 0.04:
                row[column] = rng.choice(EDGE_CASE_VALUES[data_type])
    if table == "gym_competitors":
        return rows
    if table == "free_trials":
        rows[1]["seconds_watched"] = rows[2]["seconds_watched"] = 2**31 - 1
        rows[3]["seconds_watched"] = -(2**31)
    # Duplicate a few rows, and add skew by repeating one until it makes up a third of the table.
    return rows + rng.sample(rows, 50) + [rows[0]] * (len(rows) // 2)


def _corrupt_lines(rows: list[dict], rng: random.Random) -> list[dict]:
    for row in rows:
        if row["line_no"] > 1 and '"' not in row["raw_text"] and rng.random() < 0.3:
            fields = row["raw_text"].split(",")
            fields[rng.randrange(len(fields))] = rng.choice(EDGE_CASE_FIELDS)
            row["raw_text"] = ",".join(fields)

    columns = list(COLUMN_TYPES["house_sales"])
    record = ",".join(str(index) for index in range(len(columns)))
    files = [
        ("houses", [None, record]),
        ("houses", ["", record, "1"]),
        (
            "houses",
            [",".join(f'"{name}"' for name in reversed(columns)), record, "", record],
        ),
        ("houses", [",".join([*columns, "price"]), f"{record},1"]),
        (
            "houses",
            [",".join([*columns, "", "note", "note"]), f'{record},,"a,b",c', record],
        ),
        (
            "gym",
            [
                ",".join(f"c{index}" for index in range(len(EDGE_CASE_FIELDS))),
                ",".join(EDGE_CASE_FIELDS),
            ],
        ),
    ]
    return rows + [
        {"file_id": file_id, "line_no": line_no, "feed": feed, "raw_text": line}
        for file_id, (feed, lines) in enumerate(files, start=1000)
        for line_no, line in enumerate(lines, start=1)
        if line is not None
    ]
