"""Edge-case data: the smallest test tables plus boundary values, ties, duplicates and hot keys, in random order.

All added rows, including the malformed lines and JSON bodies, are synthetic.
"""

from __future__ import annotations

import json
import random
from pathlib import Path

from flowsift.schemas import TABLES, UNSW
from tests import building as make
from tests.building import INF, NAN, at

FIRST_ID = 9_000_000_000_000
HOT_KEY = FIRST_ID - 1
# 02:30 on 9 March 2025 falls in the daylight saving time gap of the test session's time zone.
CLOCK_GAP = {"days": 8, "hours": 2, "minutes": 30}


def _build_file_tables() -> dict:
    nsl = make.nsl_line
    unsw = make.unsw_line
    header = UNSW.header
    numbers = [
        "1e999",
        "NaN",
        " 1",
        "1 ",
        "",
        ".5",
        "5.",
        "0x1",
        "1d",
        "١",
        "+1.50E-3",
        "-0",
    ]
    file_specs = [
        ("nsl-kdd", ["", nsl(label=" NePtune "), nsl(service=""), nsl(), nsl()], 4, {}),
        (
            "nsl-kdd",
            [nsl(label="neptune"), nsl(service='"télé"', difficulty="")],
            2,
            {"days": -20},
        ),
        (
            "nsl-kdd",
            [nsl(src_bytes=number) for number in numbers],
            len(numbers),
            CLOCK_GAP,
        ),
        (
            "nsl-kdd",
            [
                nsl(label=""),
                nsl(label=" "),
                nsl(label="\tnormal"),
                nsl() + ",",
                nsl()[:-2],
                " ",
            ],
            6,
            {},
        ),
        ("nsl-kdd", [], 0, {"days": 30}),
        ("nsl-kdd", [nsl(duration="7")] * 200, 200, {"microseconds": 1}),
        (
            "unsw-nb15",
            [
                "",
                header,
                unsw(label="1", attack_cat=" DoS"),
                unsw(label="1", attack_cat=""),
            ],
            2,
            {},
        ),
        (
            "unsw-nb15",
            [header, header, unsw(label=" 1"), unsw(id="x"), unsw(id="5")],
            4,
            {},
        ),
        ("unsw-nb15", [unsw(), header], 1, {}),
        ("unsw-nb15", [header], 0, {}),
        ("unsw-nb15", [], 0, {}),
        ("NSL-KDD", [nsl()], 1, {}),
    ]
    files = (
        make.landed_file(FIRST_ID + n, *spec, **offset)
        for n, (*spec, offset) in enumerate(file_specs)
    )
    return make.concat_tables(
        *files, {"raw_lines": [{"file_id": HOT_KEY, "line_no": 1, "line_text": nsl()}]}
    )


def _build_labelled_flows() -> list[dict]:
    edge_cases = [
        {"label": None},
        {"label": ""},
        {"label": "\tnormal"},
        {"label": " NORMAL ", "service": ""},
        {"label": "ÜBER", "service": "😀"},
        {"service": "～", "src_bytes": -5.5, "hot": 1 / 3},
        {"service": None},
        {"duration": -INF, "count": NAN},
        {"duration": -INF, "count": NAN, "split": "test", "label": "Normal "},
        {"split": "Train", "service": "elsewhere"},
        {"split": "test", "src_bytes": 1e15, "num_outbound_cmds": 2.0},
        *[{"label": "rootkit", "hot": 1.0}] * 300,
        *(
            {"label": "rootkit", "hot": 1.0, "dst_bytes": step / 64}
            for step in range(12)
        ),
    ]
    return [
        make.labelled_flow(FIRST_ID + 2 * n, **changes)
        for n, changes in enumerate(edge_cases)
    ]


def _build_live_flows() -> list[dict]:
    retries = [
        make.live_flow(
            FIRST_ID + n // 2, HOT_KEY, at(days=n // 100), dst_bytes=float(n // 2)
        )
        for n in range(400)
    ]
    burst = [
        make.live_flow(
            FIRST_ID + 1000 - n, FIRST_ID + n, at(hours=5), host_id=HOT_KEY, land=n / 8
        )
        for n in range(410)
    ]
    edge_cases = [
        {"host_id": None},
        {"event_time": None},
        {"flag": None},
        {"urgent": NAN, "event_time": at(days=-40)},
    ]
    incomplete = [
        make.live_flow(HOT_KEY - n, -1 - n, at(**CLOCK_GAP), **changes)
        for n, changes in enumerate(edge_cases)
    ]
    return retries + burst + incomplete


def _build_messages() -> list[dict]:
    valid = make.body()
    bodies = [
        *(
            None,
            "",
            " ",
            "null",
            '"{}"',
            "{}",
            f"[{valid}]",
            valid[:-1],
            valid + "}",
            valid + valid,
            f"{valid},{valid}",
        ),
        *(
            f" \n{valid}\t",
            valid.replace('"record"', '"Record"'),
            valid.replace('"hot"', '"HOT"'),
        ),
        *(make.body(flow_id) for flow_id in (None, "", " ", 7, "7", "F-1", "é")),
        *(
            json.dumps({"flow_id": "x", "record": record})
            for record in (None, [], {}, json.dumps(make.features()))
        ),
        *(
            make.body(hot=value, urgent=value)
            for value in (None, True, [1], {}, "", " 1", "1\n", "NaN", "1e999")
        ),
        make.body(
            "big", src_bytes="+1.5e3", dst_bytes=10**40, urgent=1e-12, service=None
        ),
        valid.replace('"hot": 0.0', '"hot": 1e999'),
    ]
    edge_cases = [
        make.message(FIRST_ID + n, body, at(**CLOCK_GAP, microseconds=n))
        for n, body in enumerate(bodies)
    ]
    retries = [
        make.message(HOT_KEY - n, make.body("hot", dst_bytes=n), at(days=n % 3))
        for n in range(60)
    ]
    return edge_cases + retries + retries[:5]


def _build_holdout_scores() -> list[dict]:
    scores = [
        (
            "ties",
            [(0, 0, 0.5, 0.1), (1, 1, 0.5, 0.1), (7, -1, INF, -1.0), (-1, 4, None, NAN)]
            * 80,
        ),
        (
            "at the gate",
            [(1, 1, 0.9, None)] * 7 + [(0, 1, 1.0, None)] * 3 + [(2, 0, -0.1, 3.0)] * 3,
        ),
        ("LSTM", [(3, 3, 0.2, 0.0)]),
    ]
    columns = ("true_class", "predicted_class", "p_attack", "recon_error")
    return [
        {"case_id": HOT_KEY, "model": model, **dict(zip(columns, case))}
        for model, cases in scores
        for case in cases
    ]


def _build_predictions() -> list[dict]:
    scores = [0.75, 0.7499999, NAN, None, INF, -0.01, 1.01]
    return [
        {
            "prediction_id": FIRST_ID + n,
            "request_id": HOT_KEY,
            "flow_id": HOT_KEY if n % 3 else FIRST_ID + n,
            "model": "lstm" if n % 11 else "newcomer",
            "model_version": 9,
            "scored_at": at(**CLOCK_GAP, microseconds=n // 2),
            "prediction": n % 3,
            "p_attack": scores[n % len(scores)],
        }
        for n in [*range(600), 1, 1]
    ]


def _build_verdicts() -> list[dict]:
    labels = ["smurf", " Normal", "", None]
    skewed = [
        (FIRST_ID + n, HOT_KEY, at(days=9 - n // 40), labels[n % 4]) for n in range(160)
    ]
    others = [
        (HOT_KEY - n, FIRST_ID + 3 * n, at(days=-30), labels[n % 4]) for n in range(140)
    ]
    return [
        dict(zip(("verdict_id", "flow_id", "labelled_at", "label"), row))
        for row in skewed + others + others[:3]
    ]


def _points() -> list[dict]:
    series = [
        (0, 0.25),
        (5, 0.26),
        (9.9999, 0.1),
        (10, 0.3),
        (15, NAN),
        (20, 0.9),
        (20, INF),
        (30_000, 0.5),
    ]
    return [
        {
            "dataset_id": "edge",
            "metric": "MaxPSI",
            "measured_at": at(**CLOCK_GAP, seconds=60 * minute),
            "received_at": at(days=copy_index % 9),
            "metric_value": value,
        }
        for minute, value in series
        for copy_index in range(12)
    ]


def _build_reports() -> list[dict]:
    report_json = json.dumps(
        {
            "window": "w",
            "feature_drift": {"all_features": [{"psi": 1}, None, {"feature": "hot"}]},
        }
    )
    files = [
        ("sparse", "drift_report_a.json", report_json),
        ("sparse", "drift_report_b.json", report_json + " x"),
        ("bare", "drift_report_Z.json", report_json),
        ("bare", "drift_report_a.json", "{}"),
        ("bare", "drift_report_b.JSON", report_json),
        ("broken", "drift_report_.json", "[]"),
        *[("busy", "drift_report_same.json", report_json)] * 30,
    ]
    return [
        dict(zip(("report_id", "folder", "file_name", "body"), (FIRST_ID + n, *f)))
        for n, f in enumerate(files)
    ]


def _build_run_entries() -> list[dict]:
    def build_entry(
        n: int, run_id: int, hours: int, f1: float | None, artifact_uri: str | None
    ) -> dict:
        state = {
            "model": "edge",
            "status": "FINISHED",
            "metrics": {"f1": f1},
            "artifact_uri": artifact_uri,
        }
        return {
            "entry_id": FIRST_ID + n,
            "run_id": run_id,
            "logged_at": at(hours=hours),
        } | state

    outcomes = [
        (0.7, "a"),
        (0.6999, "b"),
        (NAN, "c"),
        (INF, "d"),
        (None, "e"),
        (0.9, None),
        (0.9, "a"),
        (0.8, "A"),
    ]
    entries = [
        build_entry(n, FIRST_ID + n, 0, *outcome) for n, outcome in enumerate(outcomes)
    ]
    return (
        entries
        + entries[:2]
        + [build_entry(100 + n, HOT_KEY, -(n // 2), n / 30, "hot") for n in range(30)]
    )


def _build_approvals() -> list[dict]:
    decisions = [
        (1, -1, "Approved"),
        (2, 0, "Rejected"),
        (2, 0, "Approved"),
        (3, 1, "Approved"),
        (3, 2, "rejected"),
    ]
    decisions += [(3, 3, None), (9, 1, "Approved")]
    return [
        make.approval(FIRST_ID + n, "edge", version, at(hours=hours), decision)
        for n, (version, hours, decision) in enumerate(decisions)
    ] * 2


def write_edge_case_tables(source_dir: str, out_dir: Path) -> str:
    edge_cases = {
        "labelled_flows": _build_labelled_flows(),
        "live_flows": _build_live_flows(),
        "replay_messages": _build_messages(),
        "holdout_scores": _build_holdout_scores(),
        "prediction_log": _build_predictions(),
        "verdicts": _build_verdicts(),
        "metric_points": _points(),
        "report_files": _build_reports(),
        "run_log": _build_run_entries(),
        "approvals": _build_approvals(),
    }
    tables = make.concat_tables(
        {name: make.read_rows(source_dir, name) for name in TABLES},
        edge_cases,
        _build_file_tables(),
    )
    for rows in tables.values():
        random.Random(1).shuffle(rows)
    return make.write_tables(out_dir, **tables)
