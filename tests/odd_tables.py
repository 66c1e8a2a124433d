"""Small test tables extended with edge-case rows. All added values are synthetic."""

import math
from datetime import datetime, timedelta
from itertools import pairwise
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq

from neuraltable.operators.history import STRETCH_EPOCHS
from neuraltable.schema import FEATURES, METRICS, SAMPLE_COLUMNS, TABLES

NOON = datetime(2025, 3, 1, 12)
MODEL_TABLES = ("weights", "scalers", "start_weights")

NUMBERS = ["+007", ".5", "5.", "1E-3", "  2.5 ", "-0", "5.e2", "1e-999"]
INFINITIES = ["inf", " -INFINITY ", "+Inf", "1e999"]
INVALID_NUMBERS = [
    "",
    " ",
    ".",
    "e5",
    "1e",
    "+-1",
    "1 2",
    "NaN",
    "1.5d",
    "2f",
    "0x1p3",
    "1_000",
    "\t1",
]
INVALID_NUMBERS += ["١٢", "１", "1 ", "infinit", "null", "1\\", "9" * 400 + "x"]
IDS = [
    "+5",
    " 6 ",
    "-7",
    "007",
    "   ",
    "",
    "#8",
    "1.0",
    "1e3",
    str(2**63 - 1),
    str(2**63),
    "\t9",
]
LABELS = ["b", " B", "M ", "Ｍ", "В", "", "diagnosis", "Benign"]


def write_edge_case_tables(source_dir: str, output_dir: Path) -> str:
    rng = np.random.default_rng(7)
    first_valid_row = next(
        row
        for row in pq.read_table(f"{source_dir}/samples.parquet").to_pylist()
        if all(row[name] is not None and math.isfinite(row[name]) for name in FEATURES)
    )
    base_features = np.array([first_valid_row[name] for name in FEATURES])
    text_rows = _make_text_rows(base_features, rng)
    split_rows = [
        {"row_id": -i, **dict(zip(SAMPLE_COLUMNS, row))}
        for i, row in enumerate(text_rows, start=1)
    ]
    extra_rows = {
        "samples": _make_sample_rows(base_features, rng),
        "sample_lines": _make_line_rows(text_rows),
        "train_data": split_rows,
        "val_data": split_rows[::2],
        "runs": _runs(),
        "run_history": _make_history_rows(rng),
        "run_pairs": _make_run_pairs(),
        "model_files": _make_bundle_rows(rng),
        "embeddings": _make_embedding_rows(),
    }
    for name in TABLES:
        table = pq.read_table(f"{source_dir}/{name}.parquet")
        extra_table = pa.Table.from_pylist(extra_rows.get(name, []), table.schema)
        combined = pa.concat_tables([table, extra_table])
        (output_dir / f"{name}.parquet").mkdir()
        for part, indices in enumerate(
            np.array_split(rng.permutation(len(combined)), 3)
        ):
            pq.write_table(
                combined.take(indices),
                output_dir / f"{name}.parquet" / f"part-{part}.parquet",
            )
    return str(output_dir)


def write_empty_tables(source_dir: str, output_dir: Path) -> str:
    """Copy the released model tables and write all other tables with no rows."""
    for name in TABLES:
        table = pq.read_table(f"{source_dir}/{name}.parquet")
        pq.write_table(
            table if name in MODEL_TABLES else table[:0], output_dir / f"{name}.parquet"
        )
    return str(output_dir)


def _jitter_features(
    base_features: np.ndarray, rng: np.random.Generator
) -> list[float]:
    return (base_features * rng.uniform(0.7, 1.4, len(base_features))).tolist()


def _make_sample_rows(
    base_features: np.ndarray, rng: np.random.Generator
) -> list[dict]:
    def make_sample(batch_id: int, diagnosis: str | None, **overrides) -> dict:
        return {
            "batch_id": batch_id,
            "diagnosis": diagnosis,
            "received_at": NOON,
            **dict(zip(FEATURES, _jitter_features(base_features, rng))),
            **overrides,
        }

    rows = [
        make_sample(-1, "M"),
        make_sample(-2, "B", **dict.fromkeys(FEATURES)),
        make_sample(-3, "M", **dict.fromkeys(FEATURES, math.nan) | {"area_se": 3.0}),
        *(make_sample(-4, "BM"[i % 2], texture_mean=0.1) for i in range(7)),
        *(
            make_sample(-5, label)
            for label in [*LABELS, None, 'says "M", unsure', "two\nlines"]
        ),
        *(
            make_sample(2**62, "B", area_mean=value)
            for value in (math.inf, -math.inf, 1e9, -1e9, 0.0)
        ),
        *[make_sample(-6, "M", measured_at=NOON.replace(hour=23, minute=59, second=59))]
        * 3,
    ]
    return [{**row, "row_id": -i, "id": i or None} for i, row in enumerate(rows)]


def _make_text_rows(
    base_features: np.ndarray, rng: np.random.Generator
) -> list[list[str]]:
    def make_row(column_index: int, token: str) -> list[str]:
        row = [
            "77",
            "BM"[rng.integers(2)],
            *(f"{value:.5f}" for value in _jitter_features(base_features, rng)),
        ]
        row[column_index] = token
        return row

    tokens = NUMBERS + INFINITIES + INVALID_NUMBERS
    return [
        list(SAMPLE_COLUMNS),
        *(make_row(0, token) for token in IDS),
        *(make_row(1, token) for token in LABELS),
        *(make_row(2 + i % len(FEATURES), token) for i, token in enumerate(tokens)),
    ]


def _make_line_rows(text_rows: list[list[str]]) -> list[dict]:
    valid_line = ",".join(text_rows[1])
    lines = [",".join(row) for row in text_rows]
    lines += [
        valid_line,
        valid_line + ",",
        valid_line.rsplit(",", 1)[0],
        "",
        "  ",
        "\t",
        "," * 31,
        "," * 32,
        "5,M",
    ]
    rows = [
        {
            "line_id": -i,
            "file_name": "odd ü.csv",
            "line_text": text,
            "received_at": NOON,
        }
        for i, text in enumerate(lines, start=1)
    ]
    return rows + rows[1:4] + [rows[1]] * 80


def _runs() -> list[dict]:
    def make_run(run_id: str, **overrides) -> dict:
        return {
            "run_id": run_id,
            "sweep": "odd",
            "architecture": [3],
            "saved_at": NOON,
            **overrides,
        }

    similar_runs = [
        make_run(
            f"twin {i}",
            optimizer=[None, "nesterov", "gradient_descent"][i % 3],
            epochs=2,
        )
        for i in range(12)
    ]
    return [
        make_run("marathon", optimizer="nesterov", learning_rate=0.01, epochs=10),
        make_run("Marathon", architecture=[], optimizer="adam", sweep=""),
        make_run("sparse", architecture=None, learning_rate=0.0),
        make_run("broken", sweep=None),
        make_run("zeros", epochs=50),
        make_run("", architecture=[3, 4]),
        make_run("𝔸 wide letter"),
        make_run("Ａ narrow letter"),
        *similar_runs,
    ]


def _make_history_rows(rng: np.random.Generator) -> list[dict]:
    def make_history(run_id: str, epochs, **overrides) -> list[dict]:
        values = {
            metric: rng.uniform(0.4, 0.6, len(epochs)).round(2) for metric in METRICS
        }
        values |= {
            metric: np.broadcast_to(value, len(epochs))
            for metric, value in overrides.items()
        }
        return [
            {"run_id": run_id, "epoch": int(epoch), "logged_at": NOON}
            | {metric: values[metric][i] for metric in METRICS}
            for i, epoch in enumerate(epochs)
        ]

    boundary_epochs = [*range(1, 30), *range(STRETCH_EPOCHS - 20, STRETCH_EPOCHS + 20)]
    boundary_epochs += [3 * STRETCH_EPOCHS + offset for offset in (-1, 0, 5)]
    rising_acc = np.minimum(np.arange(len(boundary_epochs)), 47) / 64
    accuracies = [
        0.5,
        0.5,
        0.5,
        0.5 + 1e-9,
        0.5 + 2e-9,
        0.7,
        -3.0,
        -4.0,
        2.0,
        1e12,
        5.0,
        0.0,
    ]
    rows = [
        *make_history("marathon", boundary_epochs, val_acc=rising_acc, val_loss=0.3),
        *make_history("sparse", np.linspace(1, 2**31 - 1, 25)),
        *make_history(
            "Marathon", range(1, 13), val_loss=-1.0, val_acc=np.arange(12) % 3 - 1.0
        ),
        *make_history("broken", range(1, 4), train_acc=[math.nan, math.inf, None]),
        *make_history("zeros", range(1, 12), val_acc=0.0, val_loss=0.0),
        *make_history("𝔸 wide letter", [1], val_acc=9e12, val_loss=0.1),
        *make_history("Ａ narrow letter", [1], val_acc=9e12, val_loss=0.1),
        *(
            row
            for n in range(1, 16)
            for row in make_history(f"unsaved {n}", range(2, n + 2))
        ),
        *(
            row
            for i, acc in enumerate(accuracies)
            for row in make_history(f"twin {i}", [1, 2], val_acc=acc)
        ),
    ]
    return rows + rows[::5] + [rows[49]] * 300


def _make_run_pairs() -> list[dict]:
    run_ids = [
        "marathon",
        "marathon",
        "sparse",
        "Marathon",
        "broken",
        "zeros",
        None,
        None,
        "",
    ]
    run_ids += ["unsaved 3", "marathon", "marathon ", "twin 0", "twin 1"]
    return [
        {"pair_id": -i, "run_1": run_1, "run_2": run_2}
        for i, (run_1, run_2) in enumerate(pairwise(run_ids), start=1)
    ]


def random_layers(hidden_sizes: list[int], rng: np.random.Generator) -> list[dict]:
    return [
        {
            "w": rng.normal(size=(n_out, n_in)).tolist(),
            "b": rng.normal(size=n_out).tolist(),
        }
        for n_in, n_out in pairwise([len(FEATURES), *hidden_sizes, 2])
    ]


def _make_bundle_rows(rng: np.random.Generator) -> list[dict]:
    def make_bundle(
        run_id: str, offset_days: int = 0, hidden_sizes=(3,), **overrides
    ) -> dict:
        return {
            "run_id": run_id,
            "saved_at": NOON + timedelta(offset_days),
            "architecture": list(hidden_sizes),
            "layers": random_layers(list(hidden_sizes), rng),
            "training_history": rng.uniform(size=(2, 4)).tolist(),
            **overrides,
        }

    hidden_layer, output_layer = random_layers([3], rng)
    malformed_layers = [
        None,
        [],
        [hidden_layer],
        [hidden_layer, None],
        [output_layer, hidden_layer],
        [hidden_layer, {**output_layer, "w": None}],
        [hidden_layer, {**output_layer, "b": None}],
        [hidden_layer, {**output_layer, "b": [0.0]}],
        [hidden_layer, {**output_layer, "w": [[0.0] * 3, None]}],
        [hidden_layer, {**output_layer, "w": [[0.0] * 2, [0.0] * 4]}],
        [hidden_layer, {**output_layer, "w": [[0.0] * 3] * 3}],
        [hidden_layer, {**output_layer, "w": [[0.0] * 3, [0.0, None, 0.0]]}],
        [hidden_layer, {**output_layer, "b": [0.0, math.inf]}],
        [hidden_layer, {**output_layer, "b": [math.nan, 0.0]}],
    ]
    rows = [
        make_bundle("marathon", optimizer="tied with the store"),
        make_bundle("marathon", training_history=[[math.nan, 1.0, math.inf, math.nan]]),
        make_bundle("zeros", offset_days=-1),
        make_bundle("unsaved 9", hidden_sizes=(), training_history=None),
        make_bundle("sparse", offset_days=1, training_history=[]),
        make_bundle("new", training_history=[[0.0, 0.0, 0.0, -math.inf]]),
        make_bundle("new", offset_days=2, architecture=None),
        *(
            make_bundle("Marathon", offset_days=3, layers=layers)
            for layers in malformed_layers
        ),
    ]
    return [{**row, "save_id": 10_000 + i} for i, row in enumerate(rows)]


def _make_embedding_rows() -> list[dict]:
    invalid_vectors = [
        None,
        [],
        [0.5] * 63,
        [0.5] * 65,
        *([0.5] * 63 + [v] for v in (None, math.nan)),
    ]
    rows = [{"embedding": vector, "label": 1} for vector in invalid_vectors]
    rows += [
        {"embedding": [0.25] * 64, "label": label} for label in (None, -1, 10, 9, 9)
    ]
    return [{**row, "vec_id": -i} for i, row in enumerate(rows, start=1)]
