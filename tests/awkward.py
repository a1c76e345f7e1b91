"""Test datasets with the edge cases that the table schemas allow.

All data here is synthetic, including the malformed lines and files.
"""

import json
import random
from datetime import datetime, timedelta
from pathlib import Path

import pyarrow.parquet as pq

from ledgerflow.schemas import TRANSACTION_SCHEMA
from ledgerflow.sources.dataset import TABLE_SCHEMAS
from tests.rows import INF, NAN, create_arrow_table

HEADER = ",".join(TRANSACTION_SCHEMA.names)

_CUSTOMERS = [f"C{number}" for number in range(40)] + ["C0"] * 20
_ODD_NAMES = [
    None,
    "",
    "m1",
    " M1",
    "Ｍ1",
    "C1, guichet é",
    "😀",
    "￿",
    "C" + "9" * 4000,
]
_TYPES = ["TRANSFER", "TRANSFER", "CASH_OUT", "CASH_OUT", "PAYMENT", "CASH_IN"]
_ODD_TYPES = [None, "", "transfer", "TRANSFER ", "DÉBIT"]
_ODD_MONEY = [None, NAN, INF, -INF, -0.0, 0.0, -0.01]
_LOADS = (-3, 0, 2, 10, 11)


def write_edge_case_dataset(output_dir: Path, seed: int = 7) -> str:
    """Write all tables with edge-case rows and return the directory path."""
    rng = random.Random(seed)
    tables = {
        "wallet_txns": _generate_transactions(rng),
        "csv_lines": _build_csv_lines(),
        "csv_later_lines": _build_later_csv_lines(),
        "hwm_marks": _build_watermarks(),
        "run_events": _generate_run_events(rng),
        "history_files": _build_history_files(),
        "label_reviews": _generate_label_reviews(random.Random(seed)),
    }
    for name, rows in tables.items():
        rng.shuffle(rows)
        pq.write_table(
            create_arrow_table(rows, TABLE_SCHEMAS[name]),
            output_dir / f"{name}.parquet",
        )
    return str(output_dir)


def write_empty_dataset(output_dir: Path) -> str:
    """Write all tables with no rows and return the directory path."""
    for name, schema in TABLE_SCHEMAS.items():
        pq.write_table(create_arrow_table([], schema), output_dir / f"{name}.parquet")
    return str(output_dir)


def _generate_transactions(rng: random.Random) -> list[dict]:
    def maybe_edge_case(default: object, edge_cases: list) -> object:
        return rng.choice(edge_cases) if rng.random() < 0.04 else default

    def generate_version(txn_id: int, load_index: int) -> dict:
        txn_type = rng.choice(_TYPES)
        amount = rng.choice(
            [0.0, 1.0, 10.0, 100.0, 100.0, round(10 ** rng.uniform(-2, 8), 2)]
        )
        balance = rng.choice([amount, amount + 50])
        recipient = (
            f"M{rng.randrange(25)}" if txn_type == "PAYMENT" else rng.choice(_CUSTOMERS)
        )
        hour = load_index * 60 + rng.choice(
            [0, 1, 2, 3, 24, 25, 26, 49, rng.randrange(61)]
        )
        return {
            "txn_id": txn_id,
            "step": maybe_edge_case(hour, [None, 0, -1, -25, 5]),
            "type": maybe_edge_case(txn_type, _ODD_TYPES),
            "amount": maybe_edge_case(amount, _ODD_MONEY),
            "nameOrig": maybe_edge_case(rng.choice(_CUSTOMERS), [*_ODD_NAMES, "M1"]),
            "oldbalanceOrg": maybe_edge_case(balance, _ODD_MONEY),
            "newbalanceOrig": maybe_edge_case(
                round(balance - amount, 2), [*_ODD_MONEY, balance]
            ),
            "nameDest": maybe_edge_case(recipient, _ODD_NAMES),
            "oldbalanceDest": maybe_edge_case(0.0, [*_ODD_MONEY, 7.0]),
            "newbalanceDest": maybe_edge_case(
                0.0 if txn_type == "PAYMENT" else amount, _ODD_MONEY
            ),
            "isFraud": maybe_edge_case(int(rng.random() < 0.05), [None, -1, 2, 1]),
            "isFlaggedFraud": maybe_edge_case(
                int(rng.random() < 0.05), [None, -1, 2, 1]
            ),
        }

    rows, latest_by_id = [], {}
    for load_index, load_no in enumerate(_LOADS):
        txn_indices = range(load_index * 400, load_index * 400 + 400)
        load_txns = {(txn_index - 500) * 9001: None for txn_index in txn_indices}
        load_txns |= {
            seen_id: rng.choice([None, latest_by_id[seen_id]])
            for seen_id in latest_by_id
            if rng.random() < 0.1
        }
        for txn_id, replayed_row in load_txns.items():
            latest_by_id[txn_id] = replayed_row or generate_version(
                txn_id, rng.choice([load_index, load_index, 0])
            )
            rows += [latest_by_id[txn_id] | {"load_no": load_no}] * maybe_edge_case(
                1, [2, 3, 40]
            )
    return rows


def _generate_label_reviews(rng: random.Random) -> list[dict]:
    rows = []
    for load_no in (-4, *_LOADS, 12):
        for txn_index in rng.sample(range(-20, 2020), 300):
            review = {"txn_id": (txn_index - 500) * 9001, "load_no": load_no}
            rows += [
                review | {"isFraud": rng.choice([0, 0, 1, 1, None, 2])}
            ] * rng.choice([1, 3])
    return rows


def _build_csv_lines() -> list[dict]:
    files = {
        "plain.csv": [
            HEADER,
            "1,1,TRANSFER,10.5,C1,100,89.5,C2,0,10.5,1,0",
            "1,1,TRANSFER,10.5,C1,100,89.5,C2,0,10.5,1,0",
            "",
            "4000000000,+2, PAYMENT ,1.5E3,C1,2e3,500.,M2,.0,0,0,0",
            "   ",
            "3,-4,DÉBIT,NaN,,Infinity,-Infinity,,,,,",
            "#4,1,CASH_IN,1,C1,0,1,C2,5,4,0,0",
        ],
        "Quoted é 100%+.csv": [
            ",".join(f'"{name}"' for name in TRANSACTION_SCHEMA.names),
            '"5","7","CASH_OUT","20","C1, desk 2","20","0","say ""hi""","0","20","0","1"',
            '"6","","","1,200.50","C1","20","0","C2","0","20","0","0"',
        ],
        "_damaged.csv": [
            HEADER,
            "7,1,TRANSFER",
            "8,1,TRANSFER,1,C1,1,0,C2,0,1,0,0,resent,2",
            "9;1;TRANSFER;1;C1;1;0;C2;0;1;0;0",
            HEADER,
            "10,7.5,TRANSFER,n/a,C1,1,0,C2,0,1,no,0",
            "9223372036854775807,2147483647,TRANSFER,1,C1,1,0,C2,0,1,0,0",
            "-9223372036854775808,-2147483648,TRANSFER,Inf,C1,1,0,C2,0,1,0,0",
            "9223372036854775808,1,TRANSFER,1,C1,1,0,C2,0,1,0,0",
            "11,2147483648,TRANSFER,1,C1,1,0,C2,0,1,0,0",
            ",,,,,,,,,,,",
        ],
        "header_only.csv": [HEADER],
        "blank_header.csv": [" ", "12,3,DEBIT,1,C1,1,0,C2,0,1,0,0"],
        "short_header.csv": ["id,,amount", "13,3,,4", "2147483648,-3"],
    }
    return _to_line_records(files)


def _build_later_csv_lines() -> list[dict]:
    short_lines = ["id,,amount", "13,3,,4", "2147483648,-3"]
    files = {
        "resent [1].csv": short_lines,
        "_padded.csv": ["", " ", short_lines[0], "  ", *short_lines[1:], ""],
        "reordered.csv": [short_lines[0], short_lines[2], short_lines[1]],
        "short_header.csv": short_lines[:2],
        ".no_id.csv": [
            HEADER.removeprefix("txn_id,"),
            "1,DEBIT,1e3,C1,1,0,C2,0,Inf,0,1",
        ],
        "Mixed.CSV": [
            '"AMOUNT",note,"Step",tpye,namedest',
            '+.5,x,7.5,A,"C1, b"',
            "NaN",
            ",,,,",
        ],
        "a:copy.gz": ["step", "+5", "step", "2147483648"],
        "b/copy": ["step", "+5", "step", "2147483648"],
        "header_only.csv": [HEADER],
        "no_bytes.csv": [""],
    }
    return _to_line_records(files)


def _to_line_records(files: dict[str, list[str]]) -> list[dict]:
    return [
        {"file_name": name, "line_no": line_no, "line_text": text}
        for name, lines in files.items()
        for line_no, text in enumerate(lines, start=1)
    ]


def _build_watermarks() -> list[dict]:
    histories = {
        "step_hwm": [("step", "9"), ("step", "200"), ("step", "120")],
        "STEP_HWM": [("step", "1"), ("step", "2"), ("step", "3"), ("step", "-5")],
        "reset": [("step", "100"), ("step", None)],
        "garbled": [("step", "12.5")],
        "far_ahead": [("step", "99999999999")],
        "moved": [("step", "5"), ("txn_id", "900100")],
        "by_load": [("load_no", "2")],
        "by_amount": [("step", "1"), ("amount", "5")],
    }
    return [
        {"name": name, "batch_id": batch_id, "expression": column, "value": value}
        for name, commits in histories.items()
        for batch_id, (column, value) in enumerate(commits, start=8)
    ]


def _generate_run_events(rng: random.Random) -> list[dict]:
    errors = [
        None,
        "",
        "worker 12 lost 3 blocks",
        "worker 7 lost 40 blocks\nat line 9",
        "\nÉchec",
    ]
    # The runs span a daylight saving transition, when many time zones skip from 02:00 to 03:00.
    midnight = datetime(2024, 3, 10)
    rows = []
    for run_index in range(300):
        run_type = rng.choice(["full", "incremental"])
        final_status = rng.choice(["completed", "failed"])
        statuses = rng.choice(
            [["pending", "running", final_status], ["running", "running", final_status]]
        )
        event_time = midnight + timedelta(minutes=10 * rng.randrange(-30, 30))
        for seq, status in enumerate(statuses):
            event_time += timedelta(
                seconds=rng.choice([0, 600, 1200, -600, 0.123456, 61.004])
            )
            error = rng.choice(errors) if status == "failed" else None
            event = {
                "task_id": f"run-{run_index}",
                "seq": seq,
                "type": run_type,
                "status": status,
            }
            rows += [event | {"event_time": event_time, "error": error}] * rng.choice(
                [0, 1, 1, 1, 1, 3]
            )
    return rows


def _build_history_files() -> list[dict]:
    def build_json_record(
        task_id: str, indent: int | None = None, **overrides: object
    ) -> str:
        fields = {
            "task_id": task_id,
            "status": "completed",
            "type": "full",
            "execution_time_sec": 1.25,
            "finished_at": "2024-03-10T02:30:00.123456",
        }
        return json.dumps(fields | overrides, indent=indent)

    files = {
        "a.json": build_json_record("a"),
        "a-copy.json": build_json_record("a"),
        "_b é.json": build_json_record("_b é", indent=2, note={"nested": ["é" * 3000]})
        + "\n",
        "c.json": build_json_record("c", finished_at="unknown", execution_time_sec=3),
        "d.json": build_json_record(
            "d", finished_at="2024-01-01T00:00:00", status=None
        ),
        "e.json": '{"task_id": "e"}',
        "run-1.json": build_json_record("run-1", type="stale"),
        "no-members.json": "{}",
        "empty.json": "",
        "cut.json": build_json_record("cut")[:-9],
        "twice.json": build_json_record("twice") * 2,
        "list.json": f"[{build_json_record('list')}]",
        "null.json": "null",
        "single-quoted.json": "{'task_id': 'single-quoted'}",
        "f.JSON": build_json_record("f"),
        "g.json.bak": build_json_record("g"),
    }
    return [{"file_name": name, "file_text": text} for name, text in files.items()]
